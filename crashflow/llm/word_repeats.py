"""Removal of word sequences that occurred before, found by recompression.

Recompression shortens a text in rounds that treat equal stretches alike:
runs of one word become one symbol, then neighbouring symbols become one
where the first belongs to a left and the second to a right class.  Both
steps look at neighbouring words only, so equal sequences get the same
symbols but for their outermost words.  Symbols are named by the words they
stand for, which makes names agree in all documents without exchanging them.
Longer symbols named from four neighbours are the anchors that reveal
repeats; equal windows are then verified by name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from crashflow.llm.repeats import Sums, covered, mixed, repeated_windows, with_places

# Neighbouring symbols that are named together.
JOINED_SYMBOLS = 4
REMEMBERED_WORDS = 500_000


class _WordNames(dict):
    """Remembers the 64-bit names of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        name = self[word] = xxhash.xxh64_intdigest(word)
        return name


class WordTexts:
    """Documents as words, separated by ASCII white space."""

    step = 3

    def __init__(self, window: int):
        if window < 4:
            raise ValueError("sequences of at least 4 words are compared")
        self.window = window
        self.names = _WordNames()

    def __getstate__(self) -> dict:
        return {"window": self.window, "names": _WordNames()}

    def units(self, text: str | bytes | None) -> list[bytes]:
        return (text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")).split()

    def cut(self, units: list[bytes], start: int, end: int) -> bytes:
        return b" ".join(units[start:end])

    def length(self, units: list[bytes]) -> int:
        return len(units)

    def symbols(self, documents: list[list[bytes]]) -> tuple[np.ndarray, int]:
        return np.concatenate([np.fromiter(map(self.names.__getitem__, d), np.uint64, len(d)) for d in documents]), self.window

    def anchors(self, sums: Sums, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = len(symbols) - self.window + 1
        windows = np.arange(count)
        side = mixed(symbols) & np.uint64(1)
        # A symbol ends where neither a run nor a left-right pair goes on.
        ends = (symbols[1:] != symbols[:-1]) & ~((side[:-1] == 0) & (side[1:] == 1))
        starts = np.concatenate(([0], np.flatnonzero(ends) + 1, [len(symbols)]))
        middle = mixed(symbols[windows + self.window // 2] + np.uint64(1))
        if len(starts) <= JOINED_SYMBOLS:
            return middle, -windows
        low, high = starts[:-JOINED_SYMBOLS], starts[JOINED_SYMBOLS:]
        names = sums.names(low, high)
        placed, mask = with_places(names)
        levels = [placed]
        # The outermost words of a window may be part of symbols that end outside it.
        first = np.searchsorted(low, windows + 1)
        behind = np.searchsorted(high, windows + self.window - 1, side="right")
        inside = behind - first
        while 2 << (len(levels) - 1) <= inside.max():
            step, last = 1 << (len(levels) - 1), levels[-1]
            levels.append(np.minimum(last, np.concatenate((last[step:], np.full(min(step, len(last)), last[-1])))))
        table = np.stack(levels)
        some = np.flatnonzero(inside > 0)
        level = np.frexp(inside[some].astype(np.float64))[1] - 1
        best = np.minimum(table[level, first[some]], table[level, behind[some] - (1 << level)])
        # Windows that long runs fill hold no whole symbol; their middle word stands in.
        spots = -windows
        spots[some] = low[(best & mask).astype(np.int64)]
        middle[some] = names[(best & mask).astype(np.int64)]
        return middle, spots


def without_repeated_sequences(docs: DataFrame, words: int = 20, keep_first: bool = True) -> DataFrame:
    """Each document without the words that repeated sequences of ``words`` words cover.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the remaining
    words joined by one space) and ``kept_sha256`` of its UTF-8 form.
    Sequences are judged on the input and never cross documents.  With
    ``keep_first`` a sequence's first occurrence stays: the one in the
    smallest ``doc_id``, and there the first.  Null and empty texts have no
    words.  ``doc_id`` names a document: equal rows are one document and
    rows with a null id stay as they are.
    """
    texts = WordTexts(words)
    repeats = repeated_windows(docs, texts, keep_first)

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                units = texts.units(row.text)
                gone = covered(row.repeats, len(units), words)
                left = [w for w, g in zip(units, gone.tolist(), strict=True) if not g] if gone.any() else units
                kept = b" ".join(left)
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((row.doc_id, len(units), len(units) - len(left), kept.decode("utf-8", "surrogatepass"), digest))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    schema = "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"
    return docs.select("doc_id", "text").join(repeats, "doc_id", "left").mapInPandas(remove, schema)
