"""Benchmark passages in documents, found by latent semantic retrieval.

The passages of the benchmark are weighted by TF-IDF, with word frequencies
counted over the passages of all documents.  A randomised singular value
decomposition of that matrix, from one distributed product, gives a small
latent space in which items stay apart; the space of the documents' own
passages would be filled by their common words.  Items are placed there by
their own passages, so that long ones are found like short ones.  Document
passages that lie close to an item's passage are candidates; the longest common
subsequence of words with the whole item, and for weaker matches its answer,
decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = ".,;:!?\"'()[]{}*$%&#|"
# A passage is two neighbouring steps, so any run of a step's length lies within one.
STEP_WORDS = 16
LATENT_SIZE = 128
OVERSAMPLING = 16
# Entries of the summed matrix that travel together.
SUMMED_ROWS = 256


def normal_words(text: str | None) -> list[str]:
    """Words of the text without case and punctuation."""
    text = (text or "").lower()
    for mark in MARKS:
        if mark in text:
            text = text.replace(mark, " ")
    return text.split()


def word_ids(text: str | None, vocabulary: dict[str, int]) -> np.ndarray:
    """Ids of all words of the text; words that no item has get the id behind the last."""
    words = normal_words(text)
    return np.fromiter(map(vocabulary.get, words, repeat(len(vocabulary))), np.int64, len(words))


def passage_starts(count: int) -> np.ndarray:
    """Where the passages of a text of ``count`` words start; a last short step joins its neighbour."""
    return np.arange(0, max(1, count - STEP_WORDS), STEP_WORDS) if count else np.array([], np.int64)


def summed(docs: DataFrame, vocabulary: dict[str, int], width: int, add) -> np.ndarray:
    """Sum over all documents of a matrix with a row per vocabulary word.

    ``add(total, ids)`` adds one document.  Each task sums its documents, and
    row blocks of the tasks' sums are added on the cluster; the driver gets
    one matrix of the vocabulary's size.
    """

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(vocabulary) + 1, width))
        for frame in frames:
            for text in frame["text"]:
                add(total, word_ids(text, vocabulary))
        blocks = range(0, len(total), SUMMED_ROWS)
        yield pd.DataFrame({"block": list(blocks), "part": [total[b : b + SUMMED_ROWS].tobytes() for b in blocks]})

    def merge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in parts:
            for block, part in zip(frame["block"], frame["part"], strict=True):
                values = np.frombuffer(part)
                sums[block] = sums[block] + values if block in sums else values
        yield pd.DataFrame({"block": list(sums), "part": [s.tobytes() for s in sums.values()]})

    schema = "block long, part binary"
    parts = docs.select("text").mapInPandas(partial, schema).repartition("block").mapInPandas(merge, schema)
    total = np.zeros((len(vocabulary) + 1, width))
    for row in parts.toLocalIterator():
        values = np.frombuffer(row["part"]).reshape(-1, width)
        total[row["block"] : row["block"] + len(values)] += values
    return total


@dataclass
class PassageSpace:
    """Benchmark items and the latent space that passages are compared in.

    ``placed`` has a row per passage of an item; ``owners`` and ``offsets``
    tell the item and the word that the passage starts at.
    """

    vocabulary: dict[str, int]
    projection: np.ndarray
    placed: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    item_ids: list[int]
    item_words: list[list[int]]
    answers: list[list[int]]


def fit_passage_space(docs: DataFrame, items: pd.DataFrame, answer_words: int) -> PassageSpace:
    """Decompose the TF-IDF matrix of the items' passages and place these passages in its latent space."""
    texts = [normal_words(t) for t in items["text"]]
    vocabulary = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
    other = len(vocabulary)

    def add_passages(total: np.ndarray, ids: np.ndarray) -> None:
        if len(ids):
            pairs = np.unique(np.arange(len(ids)) // STEP_WORDS * (other + 1) + ids)
            total[:, 0] += np.bincount(pairs % (other + 1), minlength=other + 1)
            total[other, 1] += -(-len(ids) // STEP_WORDS)

    counted = summed(docs, vocabulary, 2, add_passages)
    idf = np.log((1 + counted[other, 1]) / (1 + counted[:, 0])) + 1e-3
    idf[other] = 0

    passages = docs.sparkSession.createDataFrame(items[["text"]])
    size = min(other, LATENT_SIZE + OVERSAMPLING)
    test = np.linalg.qr(np.random.default_rng(11).standard_normal((other, size)))[0]
    weighted = np.vstack((test, np.zeros((1, size)))) * idf[:, None]

    def add_product(total: np.ndarray, ids: np.ndarray) -> None:
        known = np.flatnonzero(ids != other)
        if len(known):
            step, word = known // STEP_WORDS, ids[known]
            first = np.flatnonzero(np.diff(step, prepend=-1))
            sums = np.add.reduceat(weighted[word], first, axis=0)
            np.add.at(total, word, np.repeat(sums, np.diff(first, append=len(known)), axis=0))

    product = (summed(passages, vocabulary, size, add_product) * idf[:, None])[:other]
    # The product is G @ test for the Gram matrix G; its Nystroem form has the singular vectors of the passages.
    shift = 1e-9 * np.linalg.norm(product) + 1e-12
    product += shift * test
    core = test.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    half = product @ (vectors / np.sqrt(np.maximum(values, shift)))
    basis = np.linalg.svd(half, full_matrices=False)[0][:, :LATENT_SIZE]
    projection = np.vstack((basis * idf[:other, None], np.zeros((1, basis.shape[1])))).astype(np.float32)

    words = [[vocabulary[w] for w in t] for t in texts]
    spots = [(item, start) for item, w in enumerate(words) for start in passage_starts(len(w)).tolist()]
    placed = np.array([projection[words[item][start : start + 2 * STEP_WORDS]].sum(axis=0) for item, start in spots])
    owners, offsets = np.array(spots).T
    given = items["answer"] if "answer" in items else [None] * len(items)
    answers = [
        [vocabulary.get(w, other) for w in normal_words(a)] if isinstance(a, str) and a.strip() else w[-answer_words:]
        for a, w in zip(given, words, strict=True)
    ]
    return PassageSpace(vocabulary, projection, placed, owners, offsets, items["item_id"].tolist(), words, answers)


def common_subsequence(words: list[int], places: dict[int, int], length: int) -> int:
    """Length of the longest common subsequence with the item whose word positions are ``places`` (bit sets)."""
    full = (1 << length) - 1
    row = full
    for word in words:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return length - row.bit_count()


def word_places(words: list[int]) -> dict[int, int]:
    """The positions of each word as a bit set."""
    bits: dict[int, int] = {}
    for i, word in enumerate(words):
        bits[word] = bits.get(word, 0) | 1 << i
    return bits


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    least_cosine: float = 0.4,
    least_part: float = 0.4,
    strong_share: float = 0.8,
    weak_share: float = 0.55,
    answer_share: float = 0.5,
    answer_words: int = 8,
    passages_per_block: int = 4000,
) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id``, ``item_id``, ``share``.

    ``share`` is the largest part of the item's words that a passage of the
    document and its surroundings have in the same order.  Candidates have a
    cosine of ``least_cosine`` with a passage of the item and reach
    ``least_part`` of that passage's length in its direction, so that a single
    shared word is not enough.  A match needs ``strong_share``, or
    ``weak_share`` and, also in order, ``answer_share`` of the item's answer:
    its ``answer`` column or else its last ``answer_words`` words.  That finds
    items with up to a third of their words replaced; passages that merely share
    common words stay below half.  ``benchmark`` has ``item_id`` and ``text``
    and is searched in blocks of about ``passages_per_block`` item passages,
    which bounds what is sent to the tasks.  Items without words are ignored; null and empty
    documents match nothing; equal rows match alike.
    """
    columns = ["item_id", "text"] + [c for c in ("answer",) if c in benchmark.columns]
    usable = benchmark.select(*columns).where("item_id is not null and text rlike '[\\\\p{L}\\\\p{N}]'").dropDuplicates(columns)
    steps = F.ceil(F.size(F.split("text", r"\s+")) / STEP_WORDS)
    blocks = max(1, -(-(usable.agg(F.sum(steps)).first()[0] or 0) // passages_per_block))
    found = None
    for block in range(blocks):
        items = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        matches = _block_matches(docs, items, least_cosine, least_part, strong_share, weak_share, answer_share, answer_words)
        found = matches if found is None else found.union(matches)
    return found


def _block_matches(
    docs: DataFrame,
    items: pd.DataFrame,
    least_cosine: float,
    least_part: float,
    strong_share: float,
    weak_share: float,
    answer_share: float,
    answer_words: int,
) -> DataFrame:
    schema = "doc_id long, item_id long, share double"
    if items.empty:
        return docs.sparkSession.createDataFrame([], schema)
    shared = docs.sparkSession.sparkContext.broadcast(fit_passage_space(docs, items, answer_words))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        space = shared.value
        other = len(space.vocabulary)
        scale = np.linalg.norm(space.placed, axis=1)
        directions = (space.placed / np.maximum(scale, 1e-12)[:, None]).T
        places = [word_places(words) for words in space.item_words]
        answers = [word_places(words) for words in space.answers]
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                ids = word_ids(text, space.vocabulary)
                starts = passage_starts(len(ids))
                known = np.flatnonzero(ids != other)
                if not len(known):
                    continue
                step = known // STEP_WORDS
                first = np.flatnonzero(np.diff(step, prepend=-1))
                steps = np.zeros((len(starts) + 1, space.placed.shape[1]), np.float32)
                steps[step[first]] = np.add.reduceat(space.projection[ids[known]], first, axis=0)
                passages = steps[:-1] + steps[1:]
                # A passage shorter than what it has to reach in any direction is no candidate.
                length = np.linalg.norm(passages, axis=1)
                far = np.flatnonzero(length >= least_part * scale.min())
                passages, starts, length = passages[far], starts[far], length[far]
                toward = passages @ directions
                close = toward >= least_cosine * length[:, None]
                best: dict[int, float] = {}
                passage, part = np.nonzero(close & (toward >= least_part * scale))
                # Where the whole item would start; all passages of one copy agree on that.
                for item, low in set(zip(space.owners[part].tolist(), (starts[passage] - space.offsets[part]).tolist(), strict=True)):
                    size = len(space.item_words[item])
                    # Words may be missing before the passage or added behind it.
                    words = ids[max(0, low - size) : max(0, low + 2 * STEP_WORDS + size)].tolist()
                    share = common_subsequence(words, places[item], size) / size
                    answer = len(space.answers[item])
                    answered = share >= weak_share and common_subsequence(words, answers[item], answer) >= answer_share * answer
                    if share >= strong_share or answered:
                        best[item] = max(share, best.get(item, 0))
                rows += [(doc_id, space.item_ids[i], s) for i, s in best.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "share"])

    return docs.select("doc_id", "text").mapInPandas(search, schema)
