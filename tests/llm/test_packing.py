"""Packing keeps every token once, within all limits, and almost without padding."""

import os
from functools import cache

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from crashflow.llm.packing import Limits, WordEncoder, pack_examples, whole_text

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="needs TOKENIZER_DIR")
END = 2

# Made-up texts with whatever could upset an encoder that works word by word.
ODD_TEXTS = [
    "", " ", "\n\t", "It's the dog's, isn't it? WE'LL see...", "café café ́x ÉTÉ STRASSE straße", "ΟΣ İstanbul ǅ",
    "a b c​d\x1ce\x85f", "12 3.14 1,000 x2y2", "你好 \U0001f600\U0001f600!", "a.b ... ?! -- __ #$% '' 's 't", "x" * 5000, "ªºµ ×÷", "&&& end&&& $5",
]


@cache
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def encoded(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, END]


def test_word_by_word_equals_the_whole_text():
    found = WordEncoder(FILE).encode(ODD_TEXTS)
    assert [[*ids.tolist(), END] for ids in found] == [encoded(t) for t in ODD_TEXTS]


def test_long_texts_are_taken_in_parts(monkeypatch):
    monkeypatch.setattr("crashflow.llm.words.BYTES_AT_ONCE", 7)
    monkeypatch.setattr("crashflow.llm.packing.KNOWN_WORDS", 3)
    encoder = WordEncoder(FILE)
    for text in ODD_TEXTS:
        assert [*encoder.encode([text])[0].tolist(), END] == encoded(text)


def check_packing(rows, wanted, limits):
    """Every id of ``wanted`` (key: lists of ids) lies in one piece, and sequences hold their pieces without gaps."""
    by_sequence, by_key = {}, {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and r["length"] > 0
        by_sequence.setdefault(r["sequence_id"], []).append(r)
        by_key.setdefault(r["doc_id"], []).append(r)
    for key, texts in wanted.items():
        pieces = sorted(by_key.pop(key), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), dtype="<u4").tolist()
        if len(texts) == 1:
            assert ids == texts[0] and {r["doc_tokens"] for r in pieces} == {len(ids)}
            assert [r["start"] for r in pieces] == np.cumsum([0, *[r["length"] for r in pieces]])[:-1].tolist()
        else:
            assert sorted(ids) == sorted(i for t in texts for i in t)
    assert not by_key
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in pieces] == np.cumsum([0, *[r["length"] for r in pieces]])[:-1].tolist()
        assert len(pieces) <= limits.segments
        assert sum(r["length"] for r in pieces) <= limits.tokens and sum(r["loss_tokens"] for r in pieces) <= limits.loss_tokens
    return [sum(r["length"] for r in pieces) for pieces in by_sequence.values()]


def test_documents_fill_their_sequences(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    limits = Limits(tokens=1024, segments=64, loss_tokens=1024)
    packed = pack_examples(docs.select("doc_id", "lang", whole_text(F.col("text")).alias("parts")), FILE, END, limits)
    wanted = {r["doc_id"]: [encoded(r["text"])] for r in docs.collect()}
    lengths = check_packing(packed.collect(), wanted, limits)
    assert all(n & (n - 1) == 0 for n in lengths)
    assert sum(n < 1024 for n in lengths) <= 10 * docs.rdd.getNumPartitions()


def test_odd_rows(spark):
    rows = [(i, [(t, True)]) for i, t in enumerate(ODD_TEXTS)] + [(None, [("twice here", True)]), (50, [("twice here", True)]), (50, [("twice here", True)])]
    rows += [(60, None), (61, []), (62, [(None, True)]), (63, [None])]
    examples = spark.createDataFrame([(i, "clash", p) for i, p in rows], "doc_id long, start string, parts array<struct<text string, loss boolean>>")
    wanted = {}
    for key, parts in rows:
        wanted.setdefault(key, []).append(encoded(parts[0][0] if parts and parts[0] else ""))
    check_packing(pack_examples(examples, FILE, END, Limits(256, 8, 256)).collect(), wanted, Limits(256, 8, 256))
    assert pack_examples(examples.limit(0), FILE, END).count() == 0


def test_answers_alone_bear_loss_and_all_limits_hold(spark):
    # Made-up turns: questions bear no loss, answers do.
    turns = [(i, [("what is this " * (i % 7 + 1), False), ("an answer " * (i * 13 % 40), True)]) for i in range(300)]
    examples = spark.createDataFrame(turns, "doc_id long, parts array<struct<text string, loss boolean>>").coalesce(1)
    limits = Limits(tokens=512, segments=12, loss_tokens=300)
    rows = pack_examples(examples, FILE, END, limits, pool_tokens=4096).collect()
    wanted = {i: [encoded(q)[:-1] + encoded(a)] for i, ((q, _), (a, _)) in turns}
    check_packing(rows, wanted, limits)
    bearing = sum(len(encoded(p[1][0])) for _, p in turns)
    assert sum(r["loss_tokens"] for r in rows) == bearing
    needed = max(sum(r["length"] for r in rows) / 512, bearing / 300, 300 / 12)
    assert len({r["sequence_id"] for r in rows}) <= 1.2 * needed + 9
