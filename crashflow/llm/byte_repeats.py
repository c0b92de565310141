"""Removal of long byte strings that occur more than once.

Only strings of a given length matter here, so no suffixes are ordered and no
longest factors computed.  Each string is grouped by an anchor, a short part
chosen by its content alone, and then compared by hash; the least and the
greatest place of a group tell whether, and where, it occurs again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from crashflow.llm.repeats import Sums, covered, lowest_of, mixed, repeated_windows, with_places

# Bytes in one symbol, and in the strings of which a window's lowest name is its anchor.
SYMBOL_BYTES = 8
ANCHOR_BYTES = 32


class ByteTexts:
    """Documents as UTF-8 bytes; a symbol is the eight bytes from a position on."""

    step = 16

    def __init__(self, window: int):
        if window < 2 * ANCHOR_BYTES:
            raise ValueError(f"strings of at least {2 * ANCHOR_BYTES} bytes are compared")
        self.window = window

    def units(self, text: str | bytes | None) -> bytes:
        return text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")

    def cut(self, units: bytes, start: int, end: int) -> bytes:
        return units[start:end]

    def length(self, units: bytes) -> int:
        return len(units)

    def symbols(self, documents: list[bytes]) -> tuple[np.ndarray, int]:
        joined = b"".join(documents)
        count = len(joined) - SYMBOL_BYTES + 1
        symbols = np.empty(count, np.uint64)
        for shift in range(SYMBOL_BYTES):
            part = symbols[shift::SYMBOL_BYTES]
            part[:] = np.frombuffer(joined, "<u8", len(part), shift)
        return mixed(symbols * np.uint64(0x9E3779B97F4A7C15)), self.window - SYMBOL_BYTES + 1

    def anchors(self, sums: Sums, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = ANCHOR_BYTES - SYMBOL_BYTES + 1
        starts = np.arange(len(symbols) - width + 1)
        names = sums.names(starts, starts + width)
        placed, mask = with_places(names)
        spots = (lowest_of(placed, self.window - ANCHOR_BYTES + 1) & mask).astype(np.int64)
        return names[spots], spots


def without_repeated_strings(docs: DataFrame, length: int = 400, keep_first: bool = False) -> DataFrame:
    """Each document without the bytes that repeated strings of ``length`` bytes cover.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept`` (the remaining bytes) and ``kept_sha256``.
    Strings are judged on the input and never cross documents; overlapping
    ones count.  ``keep_first`` keeps bytes that only first occurrences
    cover.  Null texts count as empty.  ``doc_id`` names a document: equal
    rows are one document and rows with a null id stay as they are.
    """
    texts = ByteTexts(length)
    repeats = repeated_windows(docs, texts, keep_first)

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                data = texts.units(row.text)
                gone = covered(row.repeats, len(data), length)
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((row.doc_id, len(data), len(data) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return docs.select("doc_id", "text").join(repeats, "doc_id", "left").mapInPandas(remove, schema)
