"""Phrases whose words occur together far more often than apart.

The counts of all word sequences of up to three words are held in weighted
acyclic automata: a path spells a sequence, and the state where it ends bears
its count.  States are stored in the order of a walk, so an automaton is built
from sorted sequences by appending, for each, the states behind what it shares
with the one before.

* Every task builds automata of its own texts and cuts them into prefix ranges.
* All parts of a range are united and their weights summed, which gives the
  counts of the whole corpus for that range.
* A phrase is compared with its parts, which may lie in other ranges.  Each
  range sends an automaton of the parts that it needs; composed with the counts
  of the range asked, it comes back with their weights.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.llm.storage import stored
from crashflow.llm.words import WordIndex, word_lists
from crashflow.operators.topk import top_k_per_group

MOST_WORDS = 3
NO_LANGUAGE = "und"
# Signs that end a piece of text; phrases do not reach over them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_ENDS_AS_COMMAS = bytes.maketrans(PIECE_ENDS, b"," * len(PIECE_ENDS))
# Words counted at once; three of their numbers fit in a 64-bit key.
WINDOW_WORDS = 2_000_000
# Words that a task holds before it builds automata.
HELD_WORDS = 4_000_000
# Text a prefix range stands for, which bounds what one task unites.
RANGE_BYTES = 8 << 20
# Documents, and sequences of each, that the borders of the ranges are taken from.
BORDER_DOCUMENTS = 4_000
BORDER_SEQUENCES = 16


@dataclass
class Counts:
    """Word sequences in ascending order with their weights.

    ``words`` is sorted; ``rows`` has a line of ``MOST_WORDS`` word numbers
    from 1 for every sequence, filled up with 0.
    """

    words: list[bytes]
    rows: np.ndarray
    weights: np.ndarray

    def lengths(self) -> np.ndarray:
        return (self.rows > 0).sum(axis=1)

    def only(self, chosen: np.ndarray) -> Counts:
        return Counts(self.words, self.rows[chosen], self.weights[chosen])


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers in as many bytes as the largest needs, all lowest bytes first, which compresses well."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(data: bytes, count: int) -> np.ndarray:
    whole = np.zeros((count, 8), np.uint8)
    if count:
        whole[:, : len(data) // count] = np.frombuffer(data, np.uint8).reshape(-1, count).T
    return whole.view("<i8").reshape(-1)


def automaton(counts: Counts) -> dict[str, bytes]:
    """The states of ``counts`` in walking order: depth, word and weight of each, and the words used."""
    rows, n = counts.rows, len(counts.rows)
    used, numbers = np.unique(rows, return_inverse=True)
    first = 0 if len(used) and used[0] == 0 else 1
    rows = numbers.reshape(n, MOST_WORDS) + first
    before = np.vstack((np.zeros((1, MOST_WORDS), rows.dtype), rows[:-1])) if n else rows
    # From the first word that differs from the sequence before, every word adds a state.
    differs = np.logical_or.accumulate(rows != before, axis=1) & (rows > 0)
    owner, depth = np.nonzero(differs)
    last = depth == counts.lengths()[owner] - 1
    return {
        "words": b" ".join(counts.words[i - 1] for i in used.tolist() if i),
        "depths": depth.astype(np.uint8).tobytes(),
        "labels": _planes(rows[owner, depth]),
        "weights": _planes(np.where(last, counts.weights[owner], 0)),
    }


def walked(states: dict[str, bytes]) -> Counts:
    """The sequences of an automaton that have a weight."""
    depth = np.frombuffer(states["depths"], np.uint8)
    labels, weights = _numbers(states["labels"], len(depth)), _numbers(states["weights"], len(depth))
    place = np.arange(len(depth))
    rows = np.zeros((len(depth), MOST_WORDS), np.int64)
    for d in range(MOST_WORDS):
        on_path = np.maximum.accumulate(np.where(depth == d, place, 0)) if len(depth) else place
        rows[:, d] = np.where(depth >= d, labels[on_path], 0)
    weighted = weights > 0
    return Counts(states["words"].split(b" ") if states["words"] else [], rows[weighted], weights[weighted])


def _keys(rows: np.ndarray, words: int) -> np.ndarray:
    """One ascending number per sequence; several numbers are ranked first where they would not fit."""
    base = words + 1
    pairs = rows[:, 0] * base + rows[:, 1]
    if base**MOST_WORDS >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs * base + rows[:, 2]


def united(parts: list[Counts]) -> Counts:
    """The union of automata; weights of equal sequences are summed."""
    words = sorted(set().union(*[p.words for p in parts]))
    number = {word: i for i, word in enumerate(words, 1)}
    rows = np.concatenate([np.array([0, *map(number.__getitem__, p.words)], np.int64)[p.rows] for p in parts])
    keys = _keys(rows, len(words))
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    weights = np.concatenate([p.weights for p in parts])[order]
    return Counts(words, rows[order[starts]], np.add.reduceat(weights, starts) if len(starts) else weights)


def places_of(asked: Counts, counts: Counts) -> np.ndarray:
    """Where the sequences of ``asked`` lie in ``counts``, which holds them all: the composition of the two."""
    number = {word: i for i, word in enumerate(counts.words, 1)}
    rows = np.array([0, *[number.get(word, 0) for word in asked.words]], np.int64)[asked.rows]
    both = _keys(np.concatenate((counts.rows, rows)), len(counts.words))
    return np.searchsorted(both[: len(counts.rows)], both[len(counts.rows) :])


def cut_at(counts: Counts, borders: list[tuple[bytes, ...]]) -> Iterator[tuple[int, Counts]]:
    """The non-empty parts of ``counts`` between the borders, with the number of their range."""
    if not len(counts.rows):
        return
    names = counts.words

    def place(border: tuple[bytes, ...]) -> int:
        low, high = 0, len(counts.rows)
        for d, word in enumerate(border):
            column = counts.rows[low:high, d]
            i = bisect_left(names, word) + 1
            found = i <= len(names) and names[i - 1] == word
            high = low + int(np.searchsorted(column, i, side="right")) if found else high
            low += int(np.searchsorted(column, i))
            if not found:
                return low
        return low

    ends = [*map(place, borders), len(counts.rows)]
    start = 0
    for number, end in enumerate(ends):
        if end > start:
            yield number, counts.only(slice(start, end))
            start = end


def _word_stream(text: str, index: WordIndex) -> Iterator[np.ndarray]:
    """Word numbers of a text; commas, numbered 0, stand between pieces and behind the text."""
    data = text.encode("utf-8", "replace").lower().translate(_ENDS_AS_COMMAS).replace(b",", b" , ")
    for words in word_lists(data):
        yield np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    yield np.zeros(1, np.int64)


def counted(stream: np.ndarray, names: list[bytes]) -> Iterator[Counts]:
    """Counts of all sequences of up to three words in ``stream``, by windows of their first word."""
    for low in range(0, len(stream), WINDOW_WORDS):
        window = stream[low : low + WINDOW_WORDS + MOST_WORDS - 1]
        used, local = np.unique(window, return_inverse=True)
        used = used[used > 0]
        order = sorted(range(len(used)), key=lambda i: names[used[i]])
        rank = np.zeros(len(used) + 1, np.int64)
        rank[np.array(order, np.int64) + 1] = np.arange(1, len(used) + 1)
        ranked = rank[local + (0 if window.min() == 0 else 1)]
        ranked = np.concatenate((ranked, np.zeros(MOST_WORDS - 1, np.int64)))
        starts = min(WINDOW_WORDS, len(window))
        base, keys, key, inside = len(used) + 1, [], np.zeros(starts, np.int64), np.ones(starts, bool)
        for d in range(MOST_WORDS):
            word = ranked[d : d + starts]
            inside &= word > 0
            key = key * base + word
            keys.append(key[inside] * base ** (MOST_WORDS - 1 - d))
        found, weights = np.unique(np.concatenate(keys), return_counts=True)
        rows = np.stack([found // base ** (MOST_WORDS - 1 - d) % base for d in range(MOST_WORDS)], axis=1)
        yield Counts([names[used[i]] for i in order], rows, weights)


def range_borders(docs: DataFrame, range_bytes: int) -> dict[str, list[tuple[bytes, ...]]]:
    """Borders of the prefix ranges by language, from a bounded sample of word sequences.

    They only spread the work: any borders give the same phrases.
    """
    size = docs.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    ranges = -(-(size["bytes"] or 0) // range_bytes)
    if ranges < 2:
        return {}

    def sampled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            index, found = WordIndex(), []
            index[b","]
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                stream = np.concatenate(list(_word_stream(text or "", index)))
                for start in np.linspace(0, len(stream) - 1, BORDER_SEQUENCES).astype(int).tolist():
                    words = stream[start : start + 1 + start % MOST_WORDS]
                    if words.all():
                        found.append((lang, b" ".join(index.new[i] for i in words)))
            yield pd.DataFrame(found, columns=["lang", "words"])

    share = min(1.0, BORDER_DOCUMENTS / max(size["rows"], 1))
    some = docs.sample(share, seed=7).mapInPandas(sampled, "lang string, words binary").collect()
    sequences = sorted((r["lang"], tuple(bytes(r["words"]).split(b" "))) for r in some)
    borders: dict[str, set[tuple[bytes, ...]]] = {}
    for i in range(1, ranges):
        if sequences:
            lang, words = sequences[i * len(sequences) // ranges]
            borders.setdefault(lang, set()).add(words)
    return {lang: sorted(found) for lang, found in borders.items()}


STATES = "words binary, depths binary, labels binary, weights binary"


def _row(keys: dict, counts: Counts) -> dict:
    return keys | automaton(counts)


def _all_walked(frame: pd.DataFrame) -> list[Counts]:
    return [walked(r) for r in frame[["words", "depths", "labels", "weights"]].to_dict("records")]


def sequence_counts(docs: DataFrame, borders: dict[str, list[tuple[bytes, ...]]], least: int) -> DataFrame:
    """Automata of all sequences that occur ``least`` times or more, by language and prefix range.

    ``total`` is the number of words in the range, rare ones included.
    """

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[WordIndex, list[np.ndarray]]] = {}
        size = 0

        def built() -> Iterator[pd.DataFrame]:
            for lang, (index, streams) in held.items():
                for counts in counted(np.concatenate(streams), index.new):
                    for number, part in cut_at(counts, borders.get(lang, [])):
                        yield pd.DataFrame([_row({"lang": lang, "part": number}, part)])
            held.clear()

        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                if lang not in held:
                    held[lang] = (WordIndex(), [])
                    held[lang][0][b","]
                index, streams = held[lang]
                for stream in _word_stream(text or "", index):
                    streams.append(stream)
                    size += len(stream)
                if size >= HELD_WORDS:
                    yield from built()
                    size = 0
        yield from built()

    def merged(keys: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        counts = united(_all_walked(frame))
        total = int(counts.weights[counts.lengths() == 1].sum())
        return pd.DataFrame([_row({"lang": keys[0], "part": keys[1], "total": total}, counts.only(counts.weights >= least))])

    parts = docs.mapInPandas(shards, f"lang string, part int, {STATES}")
    return parts.groupBy("lang", "part").applyInPandas(merged, f"lang string, part int, total long, {STATES}")


def _pieces(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All cuts of phrases in two: which phrases have the cut, their first parts and their rests."""
    length = (rows > 0).sum(axis=1)
    for k in range(1, MOST_WORDS):
        which = np.flatnonzero(length > k)
        first, rest = rows[which].copy(), np.zeros((len(which), MOST_WORDS), np.int64)
        first[:, k:] = 0
        rest[:, : MOST_WORDS - k] = rows[which, k:]
        yield which, first, rest


def collocations(
    docs: DataFrame, least: int = 10, covered: float = 0.5, most: int = 2000, scale: int = 1_000_000,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """The phrases of two and three words that stick together most, for every language.

    ``docs`` has ``lang`` and ``text``; other columns are ignored.  A phrase
    that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times,
    scores ``scale * a * a / (l * r)``, rounded down, at the cut where that is
    least (ties: the first).  Phrases that occur less than ``least`` times do not count.
    Those within a longer one that occurs at least ``covered`` times as often are left out.
    Returns the ``most`` best of each language: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    Letters A-Z count as lower case.  A null language is ``und``; null and
    empty texts have no words; repeated rows count each time.  Ties go to the
    more frequent phrase, then to the first in byte order.  Without frequent
    phrases the result is empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    borders = range_borders(texts, range_bytes)
    counts = stored(sequence_counts(texts, borders, least), "sequence-counts")

    def asked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The parts of each range's phrases, sent to the ranges that count them; weighted with the most frequent phrase around them."""
        for frame in frames:
            for lang, origin, own in zip(frame["lang"], frame["part"], _all_walked(frame), strict=True):
                parts = [(p, own.weights[which]) for which, *both in _pieces(own.rows) for p in both]
                rows = np.concatenate([p for p, _ in parts])
                if not len(rows):
                    continue
                keys = _keys(rows, len(own.words))
                weights = np.concatenate([w for _, w in parts])
                order = np.lexsort((-weights, keys))
                best = order[np.flatnonzero(np.diff(keys[order], prepend=-1))]
                for number, some in cut_at(Counts(own.words, rows[best], weights[best]), borders.get(lang, [])):
                    yield pd.DataFrame([_row({"lang": lang, "part": number, "origin": origin}, some)])

    def answered(keys: tuple, questions: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """Counts of the parts asked for; and for this range itself, the most frequent phrase around each of its own."""
        (own,) = _all_walked(held)
        longest, out = np.zeros(len(own.rows), np.int64), []
        for origin, question in zip(questions["origin"], _all_walked(questions), strict=True):
            places = places_of(question, own)
            np.maximum.at(longest, places, question.weights)
            out.append(_row({"lang": keys[0], "part": origin, "around": False}, Counts(question.words, question.rows, own.weights[places])))
        inner = (longest > 0) & (own.lengths() > 1)
        out.append(_row({"lang": keys[0], "part": keys[1], "around": True}, Counts(own.words, own.rows[inner], longest[inner])))
        return pd.DataFrame(out)

    def scored(keys: tuple, answers: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        (own,) = _all_walked(held)
        longest = np.zeros(len(own.rows), np.int64)
        for around in _all_walked(answers[answers["around"]]):
            longest[places_of(around, own)] = around.weights
        own = own.only((own.lengths() > 1) & (longest < covered * own.weights))
        if not len(own.rows):
            return pd.DataFrame(columns=["lang", "phrase", "a", "l", "r", "score"])
        parts = united(_all_walked(answers[~answers["around"]]))
        # Python's integers do not overflow.
        a = own.weights.astype(object)
        best = np.full(len(a), None, object)
        for which, first, rest in _pieces(own.rows):
            left = parts.weights[places_of(Counts(own.words, first, own.weights), parts)].tolist()
            right = parts.weights[places_of(Counts(own.words, rest, own.weights), parts)].tolist()
            for i, x, y in zip(which.tolist(), left, right, strict=True):
                score = scale * a[i] * a[i] // (x * y)
                if best[i] is None or score < best[i][0]:
                    best[i] = (score, x, y)
        phrases = [b" ".join(own.words[j - 1] for j in row if j).decode() for row in own.rows.tolist()]
        return pd.DataFrame({
            "lang": keys[0], "phrase": phrases, "a": own.weights,
            "l": [b[1] for b in best], "r": [b[2] for b in best], "score": [b[0] for b in best],
        })

    held = counts.drop("total")
    questions = stored(held.mapInPandas(asked, f"lang string, part int, origin int, {STATES}"), "part-questions")
    answers = stored(
        questions.groupBy("lang", "part").cogroup(held.groupBy("lang", "part"))
        .applyInPandas(answered, f"lang string, part int, around boolean, {STATES}"),
        "part-answers",
    )
    phrases = stored(
        answers.groupBy("lang", "part").cogroup(held.groupBy("lang", "part"))
        .applyInPandas(scored, "lang string, phrase string, a long, l long, r long, score long"),
        "scored-phrases",
    )
    best = top_k_per_group(phrases, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most, ["phrase", "a", "l", "r", "score"])
    totals = counts.groupBy("lang").agg(F.sum("total").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
