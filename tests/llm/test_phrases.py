"""Phrases and their counts equal those of a plain count in Python."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from conftest import data_dir

from crashflow.llm import phrases
from crashflow.llm.phrases import Counts, automaton, collocations, counted, cut_at, united, walked


def plain_phrases(rows, least, most=2000):
    counts = {}
    for lang, text in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                found.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {part for p, a in kept.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        n = sum(a for p, a in f.items() if len(p) == 1)
        scored = []
        for p, a in kept.items():
            if p not in dropped:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:most], 1):
            out.add((lang, rank, p.decode(), -a, l, r, n, -score))
    return out


def made_texts():
    rnd = random.Random(4)
    words = ["the", "The", "new", "york", "city", "of", "é", "ÉA", "a\x01b", "x\x1fy", "z" * 300] + [f"w{i}" for i in range(30)]
    signs = [" ", "  ", "\t", ", ", ".", "\n", " ", " ", " ", "\x0b", "!? "]
    rows = []
    for i in range(400):
        text = "".join(rnd.choice(words[: rnd.choice([5, 12, 41])]) + rnd.choice(signs) for _ in range(rnd.randrange(60)))
        rows.append((rnd.choice(["en", "en", "en", None, "und", "de"]), text + ("new york city hall " if i % 3 else "")))
    return rows + [(None, None), ("en", ""), ("xx", "..."), ("en", "new york " * 2000)]


@pytest.mark.parametrize("range_bytes", [1 << 30, 3000])
def test_equals_a_plain_count(spark, range_bytes):
    rows = made_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, part int").repartition(5)
    got = {tuple(r) for r in collocations(docs, least=3, range_bytes=range_bytes).collect()}
    assert got == plain_phrases(rows, 3) and len(got) > 100


def test_equals_a_plain_count_of_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    rows = [(r["lang"], r["text"]) for r in docs.collect()]
    got = {tuple(r) for r in collocations(docs, most=50, range_bytes=100_000).collect()}
    assert got == plain_phrases(rows, 10, most=50)


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two")], "lang string, text string")
    assert collocations(docs).count() == 0 and collocations(docs.limit(0)).count() == 0


def as_dict(counts):
    return {tuple(counts.words[i - 1] for i in row if i): w for row, w in zip(counts.rows.tolist(), counts.weights.tolist(), strict=True)}


def test_automata_keep_cut_and_unite_counts(monkeypatch):
    monkeypatch.setattr(phrases, "WINDOW_WORDS", 50)
    names = [b",", *[f"w{i}".encode() for i in range(12)]]
    stream = np.random.default_rng(2).integers(0, 13, 700)
    want = Counter()
    for i in range(len(stream)):
        for k in (1, 2, 3):
            if i + k <= len(stream) and stream[i : i + k].all():
                want[tuple(names[j] for j in stream[i : i + k])] += 1
    parts = list(counted(stream, names))
    assert len(parts) == 14 and as_dict(united(parts)) == want
    borders = [(b"w1", b"w5", b"w3"), (b"w1", b"w50"), (b"w2",), (b"w2", b"w2"), (b"zz",)]
    ranges = {}
    for part in parts:
        for number, some in cut_at(part, borders):
            ranges.setdefault(number, []).append(walked(automaton(some)))
    merged = {number: as_dict(united(some)) for number, some in ranges.items()}
    assert sum((Counter(m) for m in merged.values()), Counter()) == want
    for number, found in merged.items():
        assert all(sum(border <= sequence for border in borders) == number for sequence in found)
    empty = Counts([], np.zeros((0, 3), np.int64), np.zeros(0, np.int64))
    assert as_dict(walked(automaton(empty))) == {} and as_dict(united([empty])) == {}
