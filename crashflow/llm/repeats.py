"""Windows of fixed length that repeat across or within documents.

A document is a row of units (bytes or words) and every window of it gets an
anchor: a short string in it, chosen by the window's content alone, so equal
windows have equal anchors at equal places.  Neighbouring windows mostly share
the place of their anchor and form a block.  That leaves little to compare:

1. Blocks whose anchor occurs once in all documents hold no repeated window.
2. Equal blocks repeat as a whole; of them only the first goes on.
3. Where an anchor has several different blocks, as at the ends of repeated
   passages, these firsts are cut into short steps, counted from the anchor.
   All windows of a step share a core; steps with equal cores are compared
   like blocks with equal anchors.
4. Where a core has several different steps, their windows are compared one
   by one.

Every comparison is an aggregation by key, so no passage's copies are ever
gathered in one task, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.llm.storage import stored

# Documents are read together up to this many units, to keep arrays long but bounded.
UNITS_AT_ONCE = 1 << 19
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


class Texts(Protocol):
    """How documents are read: window and step lengths in units, and arrays over the joined documents."""

    window: int
    step: int

    def units(self, text: str | bytes | None) -> object: ...

    def cut(self, units: object, start: int, end: int) -> bytes: ...

    def length(self, units: object) -> int: ...

    def symbols(self, documents: list) -> tuple[np.ndarray, int]: ...

    def anchors(self, sums: Sums, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]: ...


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base``, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Sums:
    """Running sums that name any stretch of symbols by its content."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, symbols: np.ndarray):
        size = len(symbols) + 1
        if len(Sums.powers) < size:
            Sums.powers, Sums.inverses = (_powers(base, size) for base in (BASE, BASE_INVERSE))
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(symbols * Sums.powers[: size - 1], out=self.sums[1:])

    def names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * Sums.inverses[starts])


def with_places(values: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """Values whose last bits are replaced by their place, and the mask of these bits.

    The lowest of some of them tells where the lowest value is first found.
    """
    mask = np.uint64((1 << max(1, len(values).bit_length())) - 1)
    return (values & ~mask) | np.arange(len(values), dtype=np.uint64), mask


def lowest_of(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest value of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _groups(frame: pd.DataFrame, texts: Texts) -> Iterator[tuple[list[int], list]]:
    """Row numbers and units of documents to be read together."""
    rows, units, total = [], [], 0
    for row, text in enumerate(frame["text"]):
        read = texts.units(text)
        if texts.length(read) >= texts.window:
            rows.append(row)
            units.append(read)
            total += texts.length(read)
            if total >= UNITS_AT_ONCE:
                yield rows, units
                rows, units, total = [], [], 0
    if rows:
        yield rows, units


def blocks(docs: DataFrame, texts: Texts) -> DataFrame:
    """``anchor``, ``name``, ``doc_id``, ``start``, ``windows`` and ``spot`` (of the anchor, from the start) of every block."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["doc_id"].to_numpy()
            for rows, units in _groups(frame, texts):
                symbols, width = texts.symbols(units)
                sums = Sums(symbols)
                lengths = np.array([texts.length(u) for u in units])
                counts = lengths - texts.window + 1
                offsets = np.cumsum(lengths) - lengths
                owner = np.repeat(np.arange(len(rows)), counts)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = offsets[owner] + place
                anchors, spots = (a[at] for a in texts.anchors(sums, symbols))
                first = np.flatnonzero(np.concatenate(([True], (spots[1:] != spots[:-1]) | (owner[1:] != owner[:-1]))))
                size = np.diff(first, append=len(at))
                yield pd.DataFrame(
                    {
                        "anchor": anchors[first].view(np.int64),
                        "name": sums.names(at[first], at[first] + size - 1 + width).view(np.int64),
                        "doc_id": ids[np.array(rows)[owner[first]]],
                        "start": place[first].astype(np.int32),
                        "windows": size.astype(np.int32),
                        "spot": np.maximum(spots[first] - at[first], 0).astype(np.int32),
                    }
                )

    schema = "anchor long, name long, doc_id long, start int, windows int, spot int"
    return docs.select("doc_id", "text").where("doc_id is not null and text is not null").mapInPandas(read, schema)


def _excerpts(docs: DataFrame, chosen: DataFrame, texts: Texts) -> DataFrame:
    """The text of chosen blocks: ``doc_id``, ``block`` (its start), ``spot``, ``windows`` and ``excerpt``."""
    by_document = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "spot")).alias("chosen"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                units = texts.units(row.text)
                for part in row.chosen:
                    start, windows = part["start"], part["windows"]
                    text = texts.cut(units, start, start + windows - 1 + texts.window)
                    rows.append((row.doc_id, start, part["spot"], windows, text))
            yield pd.DataFrame(rows, columns=["doc_id", "block", "spot", "windows", "excerpt"])

    schema = "doc_id long, block int, spot int, windows int, excerpt binary"
    return docs.select("doc_id", "text").join(by_document, "doc_id").mapInPandas(read, schema)


def _joined(frame: pd.DataFrame, texts: Texts) -> Iterator[tuple[pd.DataFrame, np.ndarray, Sums, int]]:
    """Excerpts to be read together: their rows, offsets, sums and symbols per window."""
    for rows, units in _groups(frame.rename(columns={"excerpt": "text"}), texts):
        symbols, width = texts.symbols(units)
        lengths = np.array([texts.length(u) for u in units])
        yield frame.iloc[rows], np.cumsum(lengths) - lengths, Sums(symbols), width


def _steps(excerpts: DataFrame, texts: Texts) -> DataFrame:
    """The steps of each excerpt, laid out like blocks, with their core as ``anchor`` and the ``block`` they are from."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, offsets, sums, width in _joined(frame, texts):
                counts, spots = part["windows"].to_numpy(), part["spot"].to_numpy()
                owner = np.repeat(np.arange(len(part)), counts)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                step = (spots[owner] - place) // texts.step
                first = np.flatnonzero(np.concatenate(([True], (step[1:] != step[:-1]) | (owner[1:] != owner[:-1]))))
                size = np.diff(first, append=len(owner))
                owner, place = owner[first], place[first]
                at = offsets[owner] + place
                core = offsets[owner] + spots[owner] - texts.step * step[first]
                yield pd.DataFrame(
                    {
                        "anchor": sums.names(core, core - texts.step + 1 + width).view(np.int64),
                        "name": sums.names(at, at + size - 1 + width).view(np.int64),
                        "doc_id": part["doc_id"].to_numpy()[owner],
                        "start": (part["block"].to_numpy()[owner] + place).astype(np.int32),
                        "windows": size.astype(np.int32),
                        "block": part["block"].to_numpy()[owner],
                    }
                )

    return excerpts.mapInPandas(read, "anchor long, name long, doc_id long, start int, windows int, block int")


def _windows(excerpts: DataFrame, chosen: DataFrame, texts: Texts) -> DataFrame:
    """All windows of chosen steps: ``anchor``, ``name``, ``doc_id`` and ``start``."""
    by_block = chosen.groupBy("doc_id", "block").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("chosen"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, offsets, sums, width in _joined(frame, texts):
                steps = np.array(
                    [
                        (o - block + c["start"], c["start"], c["windows"], c["anchor"], doc_id)
                        for o, block, doc_id, chosen in zip(offsets.tolist(), part["block"], part["doc_id"], part["chosen"], strict=True)
                        for c in chosen
                    ],
                    np.int64,
                )
                place = np.arange(steps[:, 2].sum()) - np.repeat(np.cumsum(steps[:, 2]) - steps[:, 2], steps[:, 2])
                at, start, _, anchor, doc_id = np.repeat(steps, steps[:, 2], axis=0).T
                names = sums.names(at + place, at + place + width).view(np.int64)
                yield pd.DataFrame({"anchor": anchor, "name": names, "doc_id": doc_id, "start": (start + place).astype(np.int32)})

    schema = "anchor long, name long, doc_id long, start int"
    return excerpts.join(by_block, ["doc_id", "block"]).mapInPandas(read, schema)


def _compared(parts: DataFrame, keep_first: bool, more: str) -> tuple[DataFrame, DataFrame]:
    """Parts that repeat as a whole, and the first of each of several different parts with one anchor.

    Keys to join with are stored first: only then can Spark split the rows of
    a very common key.
    """
    place = F.struct("doc_id", "start", "windows", more)
    copies = parts.groupBy("anchor", "name").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    copies = stored(copies, "repeat-copies")
    unclear = stored(copies.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeat-unclear")
    whole = parts.join(copies.where("first <> last").select("anchor", "name", "first"), ["anchor", "name"])
    if keep_first:
        whole = whole.where(place != F.col("first"))
    return whole.select("doc_id", "start", "windows"), copies.join(unclear, "anchor").select("anchor", "first.*")


def repeated_windows(docs: DataFrame, texts: Texts, keep_first: bool) -> DataFrame:
    """What repeats in each document that has repeated windows.

    Returns ``doc_id`` and ``repeats``, stretches of repeated windows (first,
    count).  With ``keep_first`` only windows that also start earlier count:
    in a document with a smaller id, or further up in the same one.
    """
    found = blocks(docs, texts)
    # Keys to join with are stored first: only then can Spark split the rows of a very common key.
    shared = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeat-anchors")
    candidates = stored(found.join(shared, "anchor"), "repeat-candidates")
    blocks_again, firsts = _compared(candidates, keep_first, "spot")
    excerpts = stored(_excerpts(docs, firsts, texts), "repeat-excerpts")
    steps_again, firsts = _compared(stored(_steps(excerpts, texts), "repeat-steps"), keep_first, "block")

    windows = stored(_windows(excerpts, firsts, texts), "repeat-windows")
    spot = F.struct("doc_id", "start")
    several = windows.groupBy("anchor", "name").agg(F.min(spot).alias("first"), F.max(spot).alias("last")).where("first <> last")
    single = windows.join(stored(several, "repeat-names"), ["anchor", "name"])
    if keep_first:
        single = single.where(spot != F.col("first"))
    again = blocks_again.union(steps_again).union(single.select("doc_id", "start", F.lit(1).alias("windows")))
    return again.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))


def covered(repeats: list | None, length: int, window: int) -> np.ndarray:
    """Which of a document's ``length`` units lie in one of its repeated windows."""
    edges = np.zeros(length + 1, np.int64)
    if repeats is not None and len(repeats):
        spans = np.array([(r["start"], r["windows"]) for r in repeats], np.int64)
        np.add.at(edges, np.minimum(spans[:, 0], length), 1)
        np.add.at(edges, np.minimum(spans.sum(axis=1) - 1 + window, length), -1)
    return np.cumsum(edges)[:length] > 0
