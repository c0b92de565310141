"""Corpus operators against brute force, on texts made up for the tests."""

import collections
import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pytest
import xxhash
from conftest import data_dir
from pyspark.sql import functions as F

from crashflow.llm import decontamination, license_scan, mixing, personal_data, quality, secret_scan, simhash
from crashflow.llm.byte_repeats import without_repeated_strings
from crashflow.llm.word_repeats import without_repeated_sequences

WORDS = ["a", "b", "The", "é", "xyz", "of", "und", "que"]


def odd_texts(seed: int) -> list[tuple[int, str | None]]:
    """Shared passages of all lengths, edited copies, long runs, periodic, null and empty texts."""
    rnd = random.Random(seed)
    passages = [rnd.choices(WORDS, k=120) for _ in range(4)]
    texts: list[str | None] = [None, "", " ", "ab" * 300, "ab" * 200, "x " * 90, "x " * 50, "x\ty\n" * 40]
    for _ in range(60):
        part = list(rnd.choice(passages)[rnd.randrange(60) :][: rnd.randrange(5, 60)])
        if rnd.random() < 0.4:
            part[rnd.randrange(len(part))] = "edit"
        texts.append(" ".join(rnd.choices(WORDS, k=rnd.randrange(20)) + part + ["The"] * rnd.randrange(40)))
    texts += texts[-5:]
    return list(enumerate(texts))


def doc_frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    full = [(i, t, "s", 1, "n", 0) for i, t in rows]
    return spark.createDataFrame(full, "doc_id long, text string, source string, start int, name string, anchor int").repartition(4)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_strings_equal_brute_force(spark, keep_first):
    rows, size = odd_texts(1), 64
    data = {i: (t or "").encode() for i, t in rows}
    counts = collections.Counter(d[p : p + size] for d in data.values() for p in range(len(d) - size + 1))
    want, seen = {}, set()
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - size + 1):
            part = d[p : p + size]
            if part in seen if keep_first else counts[part] > 1:
                gone[p : p + size] = True
            seen.add(part)
        want[i] = (int(gone.sum()), hashlib.sha256(np.frombuffer(d, np.uint8)[~gone].tobytes()).hexdigest())
    got = without_repeated_strings(doc_frame(spark, rows), size, keep_first).collect()
    assert {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in got} == want
    assert sum(n for n, _ in want.values()) > 1000


@pytest.mark.parametrize("size", [6, 20])
def test_repeated_sequences_equal_brute_force(spark, size):
    rows, want, seen = odd_texts(2), {}, set()
    for i, t in rows:
        words = (t or "").split()
        gone = [False] * len(words)
        for p in range(len(words) - size + 1):
            part = tuple(words[p : p + size])
            if part in seen:
                gone[p : p + size] = [True] * size
            seen.add(part)
        want[i] = (sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    got = without_repeated_sequences(doc_frame(spark, rows), size).collect()
    assert {r["doc_id"]: (r["n_removed"], r["kept"]) for r in got} == want


def test_fingerprints_by_definition():
    def plain(text):
        words = text.lower().split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ["", "One", "one Two three", "A b c d e f", "the cat sat on the mat the cat sat on the mat"]:
        assert simhash.fingerprint(text, 4) == plain(text)
    assert simhash.fingerprint(None, 4) == 0


def test_fingerprint_links_equal_brute_force(spark):
    rnd = random.Random(4)
    marks = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        mark = rnd.getrandbits(64)
        marks.add(mark)
        for _ in range(4):
            changed = mark
            for bit in rnd.sample(range(64), rnd.randrange(1, 7)):
                changed ^= 1 << bit
            marks.add(changed)
    signed = sorted(m - (1 << 64) if m >> 63 else m for m in marks)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4}
    df = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    got = [tuple(r) for r in simhash.fingerprint_links(df, 4).collect()]
    assert len(got) == len(want) and set(got) == want


def test_fingerprint_signatures_are_never_broadcast(spark, capsys):
    marks = spark.range(2).withColumnRenamed("id", "fingerprint")
    simhash.fingerprint_links(marks, 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_groups(spark):
    rnd = random.Random(5)
    base = [" ".join(rnd.choices([f"w{i}" for i in range(500)], k=400)) for _ in range(5)]
    rows = [(i, base[i % 5] + (" tail" if i >= 10 else "")) for i in range(15)] + [(20, None), (21, ""), (22, "lone words here")]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(doc_frame(spark, rows)).collect()}
    assert got == {**{i: i % 5 for i in range(15)}, 20: 20, 21: 20, 22: 22}


def test_mix_meets_its_targets(spark):
    rnd = random.Random(6)
    rows = [(i, "w " * rnd.randrange(60), rnd.choice(["a", "a", "a", "B", "é", None])) for i in range(300)] + [(300, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = [r.asDict() for r in mixing.mix_sources(docs).collect()]
    assert len(got) == 301 and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    sizes = collections.Counter()
    taken = collections.Counter()
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    weights = dict(zip(["B", "a", "empty", "é", None], [5, 2, 1, 5, 2], strict=True))
    share, open_sources, left = {}, set(weights), 1.5 * sum(sizes.values())
    while True:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * level > 2 * sizes[s]}
        if not full:
            break
        share |= {s: 2 * sizes[s] for s in full}
        left -= sum(share[s] for s in full)
        open_sources -= full
    share |= {s: weights[s] * level for s in open_sources}
    for r in got:
        assert r["target"] == pytest.approx(share[r["source"]])
    assert all(abs(taken[s] - share[s]) <= 0.02 * share[s] + 16 for s in weights)
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in got}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert [r["taken"] for r in mixing.mix_sources(docs.where("doc_id = 300")).collect()] == [0]


def test_apportionment_by_highest_quotients(spark):
    weights = [50.5, 20.0, 20.0, 3.0, 0.4, 0.0]
    for seats in (0, 1, 7, 100):
        quotients = sorted(((-w / (2 * n - 1), i) for i, w in enumerate(weights) if w for n in range(1, seats + 1)))[:seats]
        want = collections.Counter(i for _, i in quotients)
        df = spark.createDataFrame([(i, w, seats) for i, w in enumerate(weights)], "k int, w double, seats long")
        got = {r["k"]: r["quota"] for r in mixing.apportion(df, [], "k", "w", "seats").collect()}
        assert got == {i: want[i] for i in range(len(weights))}


def test_grades_on_held_out_texts(spark):
    rnd = random.Random(7)

    def text(grade):
        words = [f"w{rnd.randrange(300)}" if rnd.random() < 0.5 else "the" for _ in range(rnd.randrange(10, 80))]
        if grade == 0:
            words[rnd.randrange(len(words))] = rnd.choice(["vile", "foul"])
        return " ".join(w.upper() + "!!" if grade == 1 else w for w in words)

    rows = [(i, text(i % 3)) for i in range(900)] + [(900, None), (901, "")]
    docs = doc_frame(spark, rows)
    ratings = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 3).cast("int").alias("grade"))
    found = quality.graded(docs, quality.train_grades(docs, ratings)).select("doc_id", "_grade.top").collect()
    held_out = [(r["doc_id"] % 3 == 2) == (r["top"] >= 0.5) for r in found if 600 <= r["doc_id"] < 900]
    assert len(found) == 902 and np.mean(held_out) > 0.95
    untrained = quality.graded(docs, quality.train_grades(docs, ratings.limit(0)))
    assert untrained.where("_grade.top < 1").count() == 0


def test_personal_data(spark):
    text = "Write to jo.doe+x@mail.example.org or +1 (202) 555-0143, from 10.0.0.255 not 10.0.0.256; pay 4111 1111 1111 1111."
    assert [text[a:b] for _, a, b in personal_data.pattern_spans(text)] == [
        "jo.doe+x@mail.example.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (202) 555-0143",
    ]
    docs = doc_frame(spark, [(1, text), (2, None), (3, ""), (4, "nothing in 12 words"), (5, "9" * 20000 + " " + "a" * 20000)])
    labelled = personal_data.labelled_lines()
    got = {r["doc_id"]: r for r in personal_data.personal_data(docs, labelled).collect()}
    assert (got[1]["n_email"], got[1]["n_ip"], got[1]["n_card"], got[1]["n_phone"]) == (1, 1, 1, 1)
    assert got[2]["base_sha256"] == hashlib.sha256(b"").hexdigest() and got[2]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in personal_data.masked(docs, labelled).collect()}
    assert "[email]" in masked[1] and "jo.doe" not in masked[1] and masked[2] is None and masked[4] == "nothing in 12 words"


def test_personal_data_patterns_equal_plain_ones():
    rnd = random.Random(6)
    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(part) <= 255 for part in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= sum(c.isdigit() for c in t) <= 19 and personal_data.luhn(re.sub("[^0-9]", "", t))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= sum(c.isdigit() for c in t) <= 15),
    ]
    pieces = ["a", "b.c", "@", ".", "-", "+", " ", "(", ")", "1", "25", "256", "10.0.0.", "4111", "1111 1111", "555-0143", "é", "\n"]
    for _ in range(4000):
        text = "".join(rnd.choices(pieces, k=rnd.randrange(25)))
        want = [(k, *m.span()) for k, (pattern, fits) in enumerate(plain) for m in re.finditer(pattern, text) if fits(m[0])]
        assert personal_data.pattern_spans(text) == want


def test_personal_data_beyond_the_patterns():
    """Lines made up for the test, with other words around the values than the labelled lines have."""
    rnd = random.Random(7)
    words = "people often went there because nobody else could help them with their house garden music river letter question".split()

    def digits(form):
        return re.sub("#", lambda _: rnd.choice("0123456789"), form)

    def groups(count):
        return ":".join(f"{rnd.getrandbits(16):x}" for _ in range(count))

    held = [
        lambda: digits("(###) ###-####"), lambda: digits("###-###-####"), lambda: digits("8 (###) ###-##-##"),
        lambda: groups(8), lambda: "2001:db8::" + groups(3),
        lambda: "{} at {} dot com".format(*rnd.sample(words, 2)), lambda: "{}.{} (at) {} (dot) net".format(*rnd.sample(words, 3)),
    ]
    harmless = [
        lambda: digits("order ################"), lambda: digits("################"), lambda: digits("order no. ###-####-###"),
        lambda: digits("order number ##########"), lambda: digits("ISBN 978-#-###-#####-#"), lambda: digits("20##-0#-1# at 1#:##:##"),
        lambda: digits("$##,###.##"), lambda: digits("release #.#.##"), lambda: digits("in 19##"), lambda: "the dot at the end",
    ]
    model = personal_data.train_spans(personal_data.labelled_lines())
    for make in held + harmless:
        right = 0
        for _ in range(40):
            value = make()
            text = " ".join([*rnd.choices(words, k=6), value, *rnd.choices(words, k=6)])
            found = [text[a:b] for _, a, b in personal_data.model_spans([text], model)[0]]
            right += found == ([value] if make in held else [])
        assert right >= 36, value
    untrained = personal_data.train_spans(personal_data.labelled_lines(copies=0))
    assert personal_data.model_spans(["call (202) 555-0143", None, ""], untrained) == [[], [], []]


def test_benchmark_items_are_found(spark):
    rnd = random.Random(8)
    vocabulary = [f"{a}{b}" for a in ("lor", "mip", "sud", "tar", "ven") for b in range(200)]
    items = [(i, " ".join(rnd.choices(vocabulary, k=30))) for i in range(20)] + [(90, None), (91, "...")]

    def page(middle=""):
        return " ".join(rnd.choices(vocabulary, k=150)) + f" {middle} " + " ".join(rnd.choices(vocabulary, k=90))

    close = items[3][1].split()
    close[5] = close[17] = "changed"
    docs = [(i, page()) for i in range(50)] + [(100, page(items[2][1].upper())), (101, page(" ".join(close))), (102, None), (103, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_matches(doc_frame(spark, docs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(100, 2), (101, 3)}


def test_long_benchmark_items_are_found(spark):
    rnd = random.Random(10)
    vocabulary = [f"{a}{b}" for a in ("lor", "mip", "sud", "tar", "ven") for b in range(200)]
    items = [(i, " ".join(rnd.choices(vocabulary, k=size))) for i, size in enumerate([33, 80, 100, 120, 160, 400] * 4)]
    docs = [(i, " ".join(rnd.choices(vocabulary, k=rnd.randrange(90))) + f" {text} " + " ".join(rnd.choices(vocabulary, k=70))) for i, text in items]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for per_block in (4000, 100):
        got = decontamination.benchmark_matches(doc_frame(spark, docs), benchmark, passages_per_block=per_block).collect()
        assert {(r["doc_id"], r["item_id"], r["share"]) for r in got} == {(i, i, 1.0) for i, _ in items}


def test_edited_benchmark_items_are_found(spark):
    """Items with a fifth and with 30% of their words replaced are found in real surroundings, and clean documents are left alone."""
    rnd = random.Random(12)
    tables = [spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{t}.parquet")) for t in ("documents", "benchmark")]
    items = {r["item_id"]: r["text"] for r in tables[1].collect() if r["item_id"] is not None and r["text"]}
    texts = [" ".join(decontamination.normal_words(r["text"])) for r in tables[0].collect()]
    clean = [t for t in texts if not any(" ".join(decontamination.normal_words(i)) in t for i in items.values())]
    words = [w for t in clean[:300] for w in t.split()]

    def edited(text, share):
        return " ".join(rnd.choice(words) if rnd.random() < share else w for w in text.split())

    copies = [(share, item) for share in (0.2, 0.3) for item in rnd.choices(sorted(items), k=150)]
    docs = [(i, " ".join([*rnd.choices(words, k=rnd.randrange(100)), edited(items[item], share), *rnd.choices(words, k=60)])) for i, (share, item) in enumerate(copies)]
    docs += [(1000 + i, t) for i, t in enumerate(clean)]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_matches(doc_frame(spark, docs).repartition(8), tables[1]).collect()}
    for share in (0.2, 0.3):
        wanted = [(i, item) for i, (s, item) in enumerate(copies) if s == share]
        assert sum(pair in found for pair in wanted) >= 0.9 * len(wanted)
    assert len({i for i, _ in found if i >= 1000}) <= 0.002 * len(clean)


def test_licenses(spark):
    docs = doc_frame(spark, [(1, "Text.\nReleased under the MIT License."), (2, "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0"), (3, None), (4, "the license of the work")])
    got = license_scan.license_notices(docs, license_scan.notice_templates(spark)).collect()
    assert {(r["doc_id"], r["line"], r["license"]) for r in got} == {(1, 2, "MIT"), (2, 1, "Apache-2.0")}


def test_licenses_over_lines_and_within_them(spark):
    templates = license_scan.notice_templates(spark)
    whole = {r["license"]: r["text"] for r in templates.where("length(text) > 600").collect()}
    header = next(text for name, text in license_scan.NOTICES if name == "GPL-3.0" and len(text) > 100)
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(header, 60))
    inside = "The code in this repository is released under the MIT License. See the file for details."
    twice = "Released under the MIT License.\nReleased under the MIT License.\nMore. Licensed under CC BY 4.0, all of it."
    rows = [(i, f"Some words first.\n\n{text}\nAnd some behind.") for i, text in enumerate(whole.values())]
    rows += [(100, f"/*\n{wrapped}\n */"), (101, inside), (102, twice), (103, "mit license " * 50), (104, "the terms of the license and of the work " * 200)]
    got = sorted((r["doc_id"], r["line"], r["license"]) for r in license_scan.license_notices(doc_frame(spark, rows), templates).collect())
    assert len(whole) == 11 and [(i, name) for i, _, name in got if i < 100] == list(enumerate(whole))
    assert [r for r in got if r[0] >= 100] == [(100, 2, "GPL-3.0"), (101, 1, "MIT"), (102, 1, "MIT"), (102, 2, "MIT"), (102, 3, "CC-BY-4.0")]


def test_secrets(spark):
    rnd = random.Random(9)

    def key():
        return "".join(rnd.choices("0123456789abcdef", k=40))

    rows = [(i, f'set token = "{key()}" now') for i in range(40)] + [(i, f"see page/of/long-names-{i}/index.html there") for i in range(40, 80)]
    rows += [(80, None), (81, "")]
    words = ["page", "long", "names", "index"]
    found = secret_scan.candidates(doc_frame(spark, rows), words)
    got = {r["doc_id"]: r["is_secret"] for r in secret_scan.scan_secrets(found, secret_scan.labelled_findings(spark, words)).collect()}
    assert got == {i: i < 40 for i in range(80)}


def test_secrets_are_told_from_hashes_ids_and_calls(spark):
    # All keys are made up for the test; none of these sentences is among the labelled lines.
    rnd = random.Random(21)

    def drawn(signs, size):
        return "".join(rnd.choices(signs, k=size))

    letters, digits = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "0123456789abcdef"
    forms = {
        "github": (1, lambda: f"my old ghp_{drawn(letters, 36)} was in that file"),
        "key id": (1, lambda: f"someone found AKIA{drawn(letters[26:52] + '234567', 15)}7 in the log"),
        "bearer": (1, lambda: f"> Authorization: Bearer {drawn(letters, 50)}"),
        "config": (1, lambda: f"  service_secret: \"{drawn(letters, 28)}\""),
        "commit": (0, lambda: f"commit: {drawn(digits, 40)}"),
        "request": (0, lambda: f'request_id = "{drawn(digits, 32)}"'),
        "call": (0, lambda: "token = get_token2(user)"),
        "hash": (0, lambda: f"SHA-256 {drawn(digits, 64)} of the download"),
    }
    cases = [(name, label, line()) for name, (label, line) in forms.items() for _ in range(30)]
    words = ["that", "file", "download", "user", "found", "name"]
    found = secret_scan.candidates(doc_frame(spark, [(i, f"Some text.\n{line}\nMore of it.") for i, (_, _, line) in enumerate(cases)]), words)
    judged = collections.Counter()
    for r in secret_scan.scan_secrets(found, secret_scan.labelled_findings(spark, words)).collect():
        name, label, _ = cases[r["doc_id"]]
        judged[name] += r["is_secret"]
    assert all(judged[name] >= 27 if label else judged[name] <= 3 for name, (label, _) in forms.items()), judged


def test_secrets_in_unquoted_assignments(spark):
    rnd = random.Random(11)

    # All keys are made up for the test.
    def key():
        return "".join(rnd.choices("0123456789abcdefGHIJKL", k=30)) + "7"

    forms = ["AWS_SECRET_ACCESS_KEY={}", "curl https://example.org/get?api_key={}&page=2", "export APP_TOKEN={}==", "SECRET_KEY={} run"]
    rows, want = [], {}
    for i in range(40):
        form, value = forms[i % 4], key()
        rows.append((i, form.format(value)))
        start = form.index("{")
        want[i] = (start, start + len(value) + 2 * ("==" in form), True)
    rows += [(i, f"see page/of/long-names-{i}/index.html there") for i in range(40, 80)]
    words = ["page", "long", "names", "index"]
    found = secret_scan.candidates(doc_frame(spark, rows), words)
    judged = secret_scan.scan_secrets(found, secret_scan.labelled_findings(spark, words)).where("doc_id < 40").collect()
    assert {r["doc_id"]: (r["start"], r["end"], r["is_secret"]) for r in judged} == want and len(judged) == 40


def test_short_and_odd_secrets(spark):
    # All passwords and keys are made up for the test.
    cases = [
        ('password = "hunter2!x"', "hunter2!x"), ('{"secret": "Tr0ub4dor&3-horse-and-battery-9"}', "Tr0ub4dor&3-horse-and-battery-9"),
        ("see https://u:pa55w0rd@db.example for it", "pa55w0rd"), ("DB_PASSWORD=correct-horse", "correct-horse"),
        ("go?api_key=ab12&next=3", "ab12"), ("if pwd == 'it is 5 o''", "it is 5 o"), ("token: b'x1 y2'", "x1 y2"), ('pwd="cut0ff', "cut0ff"),
    ]
    for text, value in cases:
        assert [text[a:b] for a, b, _ in secret_scan.candidate_spans(text)] == [value], text
    for text in ["", "the author: Jo", "at 12:30, a=b", "http://host:80/x@y", "password:", "token = ", "secret=;"]:
        assert secret_scan.candidate_spans(text) == [], text
    rnd = random.Random(12)
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    rows += [(i, f'set token = "{rnd.getrandbits(160):040x}" now') for i in range(20, 60)]
    rows += [(i, f"see page/of/long-names-{i}/index.html there") for i in range(60, 100)]
    words = ["page", "long", "names", "index"]
    found = secret_scan.candidates(doc_frame(spark, rows), words)
    got = {r["doc_id"]: r["is_secret"] for r in secret_scan.scan_secrets(found, secret_scan.labelled_findings(spark, words)).collect()}
    assert got == {i: i < 60 for i, _ in rows}
