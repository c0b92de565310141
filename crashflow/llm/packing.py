"""Packing of tokenised examples into training sequences.

A sequence has three limits at once: its tokens, the segments in it (pieces
of different examples) and the tokens that bear loss, since in instruction
data only answers do.  Packing is therefore vector bin packing, solved by the
dot-product heuristic: of the pieces that fit, a sequence takes the one whose
demands point most in the direction of the room that is left.  When none fits
whole, one is cut to fill the sequence.

Every task packs the examples of its own partition from a small pool, so
nothing is shuffled.  What is left at the end of a partition goes into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.llm.words import WordIndex, word_lists

# Signs that end words in running text; an apostrophe may start a token of its own.
PLAIN_SIGNS = string.punctuation.replace("'", "")
PLAIN_LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]*")
# Known words are forgotten beyond this number.
KNOWN_WORDS = 1_000_000
# A task's sequence numbers start behind those of the tasks before it.
SEQUENCES_PER_TASK_BITS = 36

PIECES = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold; ``tokens`` is a power of two."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


class WordEncoder:
    """Token ids of texts for a vocabulary of lower-case words, in which no token reaches over white space.

    Each distinct word is encoded once; texts are then put together from the
    ids of their words, which equals encoding them whole.  Such tokenizers
    also part letters from the signs behind them, so plain words go to the
    merge rules directly, and only the others through all of the tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # The merge rules know the bytes of a letter by printable stand-ins.
        stand_in = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._stand_ins = {c: stand_in(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self._forget()

    def _forget(self) -> None:
        self._words = WordIndex()
        self._plain: dict[str, list[int]] = {"": []}
        self._ids = np.zeros(0, dtype=np.uint32)
        self._starts = np.zeros(1, dtype=np.int64)

    def _merged(self, run: str) -> list[int]:
        """Ids of one run of plain letters or of plain signs."""
        ids = self._plain.get(run)
        if ids is None:
            ids = self._plain[run] = [token.id for token in self._tokenizer.model.tokenize(run.translate(self._stand_ins))]
        return ids

    def _learn(self) -> None:
        found, others = [], []
        for raw in self._words.new:
            word = raw.decode("utf-8", "replace").lower()
            letters = word.rstrip(PLAIN_SIGNS)
            if PLAIN_LETTERS.fullmatch(letters):
                found.append(self._merged(letters) + self._merged(word[len(letters):]))
            else:
                others.append((len(found), raw.decode("utf-8", "replace")))
                found.append([])
        encoded = self._tokenizer.encode_batch_fast([word for _, word in others], add_special_tokens=False)
        for (place, _), encoding in zip(others, encoded, strict=True):
            found[place] = encoding.ids
        self._words.new.clear()
        self._starts = np.concatenate((self._starts, self._starts[-1] + np.cumsum([len(ids) for ids in found])))
        self._ids = np.concatenate((self._ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        if len(self._words) > KNOWN_WORDS:
            self._forget()
        numbers, owners = [], []
        for owner, text in enumerate(texts):
            for words in word_lists(text.encode("utf-8", "replace").lower()):
                numbers.append(np.fromiter(map(self._words.__getitem__, words), dtype=np.int64, count=len(words)))
                owners.append(owner)
        if self._words.new:
            self._learn()
        out: list[list[np.ndarray]] = [[] for _ in texts]
        for owner, of_text in zip(owners, numbers, strict=True):
            first = self._starts[of_text]
            lengths = self._starts[of_text + 1] - first
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + lengths, lengths)
            out[owner].append(self._ids[places])
        return [parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint32), *parts]) for parts in out]


class _Example:
    """The ids of one example and how many loss-bearing ones lie before each."""

    def __init__(self, key: int | None, parts: list[tuple[np.ndarray, bool]]):
        self.key = key
        self.ids = np.concatenate([ids for ids, _ in parts])
        bears = np.concatenate([np.full(len(ids), loss) for ids, loss in parts])
        self.loss_before = None if bears.all() else np.concatenate(([0], np.cumsum(bears)))

    def loss(self, start: int, end: int) -> int:
        return end - start if self.loss_before is None else int(self.loss_before[end] - self.loss_before[start])

    def longest(self, start: int, end: int, loss: int) -> int:
        """The furthest end up to ``end`` with at most ``loss`` loss-bearing ids from ``start``."""
        if self.loss_before is None:
            return min(end, start + loss)
        return min(end, int(np.searchsorted(self.loss_before, self.loss_before[start] + loss, side="right")) - 1)


class Packer:
    """Fills one sequence after the other from a pool of pieces."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits = limits
        self.sequence = first_sequence
        self.pool: list[tuple[_Example, int, int]] = []
        self.tokens = 0

    def add(self, example: _Example) -> None:
        """Put an example into the pool, cut where it exceeds an empty sequence."""
        start, whole = 0, len(example.ids)
        while start < whole:
            end = example.longest(start, min(whole, start + self.limits.tokens), self.limits.loss_tokens)
            self.pool.append((example, start, end))
            start = end
        self.tokens += whole

    def fill(self, least_tokens: int) -> Iterator[list[tuple[_Example, int, int, int]]]:
        """Sequences while the pool holds at least ``least_tokens``: (example, start, end, offset) of each piece."""
        demands = np.array([(e - s, 1, x.loss(s, e)) for x, s, e in self.pool], dtype=np.float64).reshape(-1, 3)
        whole = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], dtype=np.float64)
        present = np.ones(len(self.pool), dtype=bool)
        scaled = demands / whole
        while self.tokens >= max(least_tokens, 1):
            room = min(self.limits.tokens, 1 << (self.tokens.bit_length() - 1))
            left = np.array([room, self.limits.segments, self.limits.loss_tokens], dtype=np.float64)
            sequence, offset = [], 0
            while left.min() > 0:
                last_segment = left[1] == 1
                fits = present & (demands <= left).all(axis=1)
                if last_segment and (present & (demands[:, 0] > left[0])).any():
                    fits &= demands[:, 0] == left[0]
                if fits.any():
                    chosen = int(np.argmax(np.where(fits, scaled @ (left / whole), -1.0)))
                    example, start, end = self.pool[chosen]
                    present[chosen] = False
                else:
                    chosen, end = self._cut(demands, present, left)
                    if chosen is None:
                        break
                    example, start, stop = self.pool[chosen]
                    self.pool[chosen] = (example, end, stop)
                    demands[chosen] = (stop - end, 1, example.loss(end, stop))
                    scaled[chosen] = demands[chosen] / whole
                sequence.append((example, start, end, offset))
                offset += end - start
                left -= (end - start, 1, example.loss(start, end))
            self.tokens -= offset
            yield sequence
        self.pool = [piece for piece, stays in zip(self.pool, present, strict=True) if stays]

    def _cut(self, demands: np.ndarray, present: np.ndarray, left: np.ndarray) -> tuple[int | None, int]:
        """The longest piece that gives something to the room left, and where to cut it."""
        for chosen in np.argsort(np.where(present, -demands[:, 0], 1.0), kind="stable"):
            if not present[chosen]:
                break
            example, start, stop = self.pool[chosen]
            end = example.longest(start, min(stop, start + int(left[0])), int(left[2]))
            if end > start:
                return int(chosen), end
        return None, 0


def whole_text(text: Column) -> Column:
    """The parts of an example all of whose tokens bear loss."""
    return F.array(F.struct(text.alias("text"), F.lit(True).alias("loss")))


def pack_examples(
    examples: DataFrame, tokenizer_file: str, end_id: int, limits: Limits = Limits(), pool_tokens: int = 1 << 17
) -> DataFrame:
    """Where every token of every example goes.

    ``examples`` has ``doc_id`` and ``parts``, a list of (``text``, ``loss``)
    whose ids are joined and closed by ``end_id``; other columns are ignored.
    Returns one row per piece: ``start`` and ``length`` within the example's
    ids, ``loss_tokens``, ``doc_tokens`` (ids of the example), the
    ``sequence_id`` and ``offset`` where it lies, and its ``ids`` as
    little-endian 32-bit numbers.

    Null and empty texts, and a null or empty list, leave the closing id
    alone.  Equal rows and null ids are examples of their own.  An empty table
    gives no rows.  Sequence numbers follow the partitions of ``examples``,
    so the input must be read from files for a repeated task to agree.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        packer = Packer(limits, TaskContext.get().partitionId() << SEQUENCES_PER_TASK_BITS)

        def packed(least_tokens: int) -> Iterator[pa.RecordBatch]:
            rows = []
            for sequence in packer.fill(least_tokens):
                for example, start, end, offset in sequence:
                    rows.append((
                        example.key, start, end - start, example.loss(start, end), len(example.ids),
                        packer.sequence, offset, example.ids[start:end].astype("<u4").tobytes(),
                    ))
                packer.sequence += 1
            if rows:
                types = [pa.int64()] * 7 + [pa.binary()]
                names = [field.split()[0] for field in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for key, parts in _examples(batch, encoder, end_id):
                packer.add(_Example(key, parts))
                if packer.tokens >= 2 * pool_tokens:
                    yield from packed(pool_tokens)
        yield from packed(1)

    return examples.select("doc_id", "parts").mapInArrow(pieces, PIECES)


def _examples(batch: pa.RecordBatch, encoder: WordEncoder, end_id: int, texts_at_once: int = 256):
    """Key and encoded parts of every row; the closing id bears loss if the last part does."""
    for low in range(0, batch.num_rows, texts_at_once):
        some = batch.slice(low, texts_at_once)
        rows = [[p or {"text": None, "loss": False} for p in parts or []] for parts in some.column("parts").to_pylist()]
        found = iter(encoder.encode([p["text"] or "" for parts in rows for p in parts]))
        for key, parts in zip(some.column("doc_id").to_pylist(), rows, strict=True):
            encoded = [(next(found), bool(p["loss"])) for p in parts]
            yield key, [*encoded, (np.array([end_id], dtype=np.uint32), encoded[-1][1] if encoded else True)]
