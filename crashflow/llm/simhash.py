"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per position of the 64-bit hashes of a document's
word shingles, set where more than half of the hashes have it set.  Two
fingerprints are linked when they differ in few bits; linked documents form
groups.

Links are found by deletion-variant signatures.  The 64 bits are cut into so
few segments that two linked fingerprints differ by at most one bit in at
least one of them (three segments for four bits).  Each fingerprint is
indexed once per segment and bit of that segment with the bit blanked out,
so such a pair shares a signature; an equality join finds it and the full
bit distance verifies it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.llm.components import connected_components
from crashflow.llm.storage import stored

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Hashes whose bits are counted at once, which bounds the memory of very long texts.
COUNTED_AT_ONCE = 65536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned fingerprint of one text; 0 when it has no words.

    Words are separated by ASCII white space; letters A-Z count as lower case.  A text of fewer words than a shingle
    is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words) + 1
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for low in range(0, last, COUNTED_AT_ONCE):
        high = min(last, low + COUNTED_AT_ONCE)
        spans = zip(starts[low:high].tolist(), ends[low + width - 1 : high + width - 1].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            marks = np.array([fingerprint(t, shingle_words) for t in frame["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": marks.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(batches, "doc_id long, fingerprint long")


def segment_masks(max_bits: int) -> list[int]:
    """Bit masks of the fewest segments of which one always differs by at most one bit."""
    count = max_bits // 2 + 1
    bounds = [FINGERPRINT_BITS * i // count for i in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:], strict=False)]


def _signed(bits: int) -> int:
    return bits - (1 << FINGERPRINT_BITS) if bits >> (FINGERPRINT_BITS - 1) else bits


def signatures(mark: Column, max_bits: int) -> Column:
    """Every deletion variant of ``mark``: the blanked bit and the remaining bits of its segment."""
    variants = []
    for mask in segment_masks(max_bits):
        for bit in (1 << i for i in range(FINGERPRINT_BITS) if mask >> i & 1):
            rest = mark.bitwiseAND(F.lit(_signed(mask & ~bit)))
            variants.append(F.struct(F.lit(_signed(bit)).alias("blank"), rest.alias("rest")))
    return F.array(*variants)


def meeting_bit(difference: Column, max_bits: int) -> Column:
    """The blanked bit of the one signature by which a pair is reported.

    A pair shares many signatures: it counts at the first segment with at
    most one differing bit, with that bit blanked or else the lowest.
    """
    choices = []
    for mask in segment_masks(max_bits):
        part = difference.bitwiseAND(F.lit(_signed(mask)))
        choices.append(F.when(F.bit_count(part) <= 1, F.when(part == 0, F.lit(_signed(mask & -mask))).otherwise(part)))
    return F.coalesce(*choices)


def fingerprint_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints at most ``max_bits`` bits apart, each once.

    A fingerprint has 64 signatures, but Spark judges the index by the size
    of the fingerprints and would broadcast it from the driver's memory, so
    the join asks for a shuffle.
    """
    index = marks.select("fingerprint", F.explode(signatures(F.col("fingerprint"), max_bits)).alias("s"))
    left = index.select(F.col("fingerprint").alias("a"), "s.blank", "s.rest")
    right = index.select(F.col("fingerprint").alias("b"), "s.blank", "s.rest")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(difference) <= max_bits)
    same = (left["blank"] == right["blank"]) & (left["rest"] == right["rest"])
    return left.join(right.hint("merge"), same & near & (left["blank"] == meeting_bit(difference, max_bits))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    links of at most ``max_bits`` differing bits, the document's own
    included.  Documents with equal fingerprints are grouped before the
    search, so large groups of copies cost one fingerprint.  Null and empty
    texts have fingerprint 0.  Rows with a null ``doc_id`` keep a row and
    join groups, but never name one.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-list")
    groups = connected_components(fingerprint_links(distinct, max_bits))
    placed = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = stored(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "group-names")
    named = stored(placed.join(names, "component").select("fingerprint", "component_id"), "named-fingerprints")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
