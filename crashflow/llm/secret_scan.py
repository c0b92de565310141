"""Secrets in texts: candidate strings, and a random forest that drops false positives.

A candidate is a long unbroken string with a digit, as keys and tokens are, or
whatever is assigned to a secret's name or stands as the password in a URL.
Identifiers, hashes, paths and function calls look alike, so a forest trained
from labelled findings judges each candidate by its length, its changes
between kinds of characters, how much of it is made of dictionary words,
whether it is written as a path or a call, and the words before it.
"""

from __future__ import annotations

import math
import random
import re
import string
import uuid
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Letters, digits and the signs of base64 and of key formats; quotes, spaces and @ end a candidate.
# An equals sign parts a name from its value, unless it pads the end.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.~-])[A-Za-z0-9+/_.~-]{14,}+(?:={1,2}(?![A-Za-z0-9+/=_.~-]))?")
# Words that name a secret before its value.
NAMES = re.compile(r"(?i)(token|secret|passw(or)?d|pwd|(api|access|private|secret).?key|credential|auth|bearer)\W*$")
# Words that name a harmless string before it.
HARMLESS = re.compile(r"(?i)(commit|sha-?\d*|md5|hash|checksum|digest|etag|uuid|guid|[^a-z]id|^id|order|version|branch|fixed in)\W*$")
# How well-known kinds of access keys start.
KEY_FORMATS = re.compile(r"gh[opsu]_|github_pat_|glpat-|AKIA|ASIA|AIza|sk[_-](live|test|proj)|xox[abprs]-|npm_|eyJ[\w-]+\.eyJ")
ASSIGNED = re.compile(r"[:=]>?\s*([bfru]{0,2}[\"'`])?$")
# The sign between a name and its value, and the value: quoted, or up to a space, a quote or the next assignment.
ASSIGNMENT = re.compile(r"[:=]>?[ \t]*(?![:=>\s])(?:[bfru]{0,2}(?=[\"'`]))?")
VALUE = re.compile(r"""(["'`])(?P<quoted>(?:\\.|(?!\1)[^\\\n])+)\1|["'`]?(?P<plain>(?:(?![&;,][\w.-]+=)[^\s"'`])+)""")
URL_PASSWORD = re.compile(r"://[^\s/:@\"'`]*:([^\s/\"'`]+)@")
URL_USER = re.compile(r"://[^\s/:@\"'`]*:$")
CLASSES = str.maketrans({**dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"), **dict.fromkeys("0123456789", "0")})
CONTEXT_CHARACTERS = 40
# How often each line of the labelled findings is used, with new values.
LINE_COPIES = 40
MARKED = re.compile("⟦(.*)⟧")
DRAWN = re.compile(r"\{(\w+)(?::(\d+))?\}")
FINDING = "doc_id long, start int, end int, features array<double>"


def secret_features(value: str, before: str, dictionary: frozenset[str]) -> list[float]:
    """Numbers that describe a candidate and the text before it."""
    kinds = value.translate(CLASSES)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    counts = Counter(value)
    spread = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    parts = re.findall("[a-z]{3,}", value.lower())
    name = ASSIGNED.sub("", before)
    return [
        float(len(value)),
        changes / len(value),
        spread,
        sum(len(p) for p in parts if p in dictionary) / len(value),
        kinds.count("0") / len(value),
        float(value.count("/") + value.count(".")),
        float(value.count("(") + value.count("[") + value.count("*") + value.count("<")),
        float(kinds.count("A") > 0 and kinds.count("a") > 0 and kinds.count("0") > 0),
        float(bool(KEY_FORMATS.match(value))),
        float(bool(HARMLESS.search(name))),
        float(bool(NAMES.search(name) or URL_USER.search(before))),
        float(bool(ASSIGNED.search(before))),
    ]


def candidate_spans(text: str) -> list[tuple[int, int, int]]:
    """Start and end of every candidate, and where the text before it starts that tells what it is."""
    spans: dict[tuple[int, int], int] = {}
    for sign in ASSIGNMENT.finditer(text):
        context = max(0, sign.start() - CONTEXT_CHARACTERS)
        if NAMES.search(text[context : sign.start()]) and (value := VALUE.match(text, sign.end())):
            start, end = value.span(value.lastgroup)
            if value["plain"]:
                end = start + len(value["plain"].rstrip(".,;"))
            if start < end:
                spans[start, end] = context
    for url in URL_PASSWORD.finditer(text):
        spans[url.span(1)] = min(url.start(), max(0, url.start(1) - CONTEXT_CHARACTERS))
    named = sorted(spans)
    last = 0
    for found in CANDIDATE.finditer(text):
        value = found[0].rstrip(".")
        start, end = found.start(), found.start() + len(value)
        while last < len(named) and named[last][1] < end:
            last += 1
        # Parts of a named value are no candidates of their own.
        within = last < len(named) and named[last][0] <= start
        if not within and len(value) >= 16 and any(c.isdigit() for c in value):
            spans[start, end] = max(0, start - CONTEXT_CHARACTERS)
    return [(start, end, context) for (start, end), context in sorted(spans.items())]


def common_words(docs: DataFrame, size: int = 5000) -> list[str]:
    """The ``size`` most frequent plain words of all documents."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("w")).where("length(w) between 3 and 20")
    return [r["w"] for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(size).collect()]


def candidates(docs: DataFrame, dictionary: list[str]) -> DataFrame:
    """``doc_id``, ``start``, ``end`` and ``features`` of every candidate in the whole texts.

    Null and empty texts have none; repeated rows and null ids are searched
    like all others; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(dictionary))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                for start, end, context in candidate_spans(text or ""):
                    rows.append((doc_id, start, end, secret_features(text[start:end], text[context:start], shared.value)))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "features"])

    return docs.select("doc_id", "text").mapInPandas(search, FINDING)


def _drawn(kind: str, size: int, words: list[str], rnd: random.Random) -> str:
    """A made-up value of one kind."""
    letters = string.ascii_letters + string.digits
    signs = {"hex": "0123456789abcdef", "key": letters, "base64": letters + "+/", "upper": string.ascii_uppercase + "234567", "number": string.digits}
    if kind in signs:
        return "".join(rnd.choices(signs[kind], k=size))
    some = rnd.choices(words, k=3)
    return {
        "uuid": lambda: str(uuid.UUID(int=rnd.getrandbits(128))),
        "word": lambda: some[0],
        "short": lambda: "".join(rnd.choices(letters, k=rnd.randrange(3, 9))),
        "phrase": lambda: rnd.choice("-_&!").join(some[: rnd.randrange(2, 4)]) + rnd.choice(["", str(rnd.randrange(100))]),
        "sentence": lambda: " ".join(some) + rnd.choice(["", " 5"]),
        "password": lambda: some[0].title() + str(rnd.randrange(1000)) + rnd.choice(["", "!", "$x", "#"]),
    }[kind]()


def labelled_lines(words: list[str], copies: int = LINE_COPIES, seed: int = 3) -> Iterator[tuple[str, int, int, float]]:
    """Made-up lines with start, end and label (1 for a secret) of the finding in each."""
    rnd = random.Random(seed)
    lines = (resources.files("crashflow.llm") / "labelled_secrets.txt").read_text(encoding="utf-8").splitlines()
    for line in lines:
        if line[:1] in "+-":
            for _ in range(copies):
                drawn = DRAWN.sub(lambda kind: _drawn(kind[1], int(kind[2] or 0), words, rnd), line[2:])
                start, end = MARKED.search(drawn).span(1)
                yield MARKED.sub(r"\1", drawn), start - 1, end - 1, float(line[0] == "+")


def labelled_findings(spark: SparkSession, dictionary: list[str]) -> DataFrame:
    """``features`` and ``label`` of the findings in made-up lines, which fill their plain words from ``dictionary``."""
    known = frozenset(dictionary)
    words = [w for w in dictionary if w.isascii() and len(w) > 3] or ["some", "plain", "words"]
    rows = []
    for line, start, end, label in labelled_lines(words):
        for a, b, context in candidate_spans(line):
            if a < end and start < b:
                rows.append((secret_features(line[a:b], line[context:a], known), label))
    return spark.createDataFrame(rows, "features array<double>, label double")


def scan_secrets(found: DataFrame, labelled: DataFrame, most_rows: int = 20_000, trees: int = 30) -> DataFrame:
    """Judge the candidates ``found``: adds ``probability`` and ``is_secret`` in place of the features.

    ``labelled`` has ``features`` and ``label`` (1 for a secret); at most
    ``most_rows`` of each label are used for training.  With findings of one
    label only, every candidate gets that label; with none, all count as
    secrets, since nothing speaks against them.
    """
    classes = [r["label"] for r in labelled.select("label").distinct().collect()]
    if len(classes) < 2:
        sure = F.lit(float(classes[0]) if classes else 1.0)
        return found.select("doc_id", "start", "end", sure.alias("probability"), (sure >= 0.5).alias("is_secret"))
    order = [F.xxhash64("features"), "features"]
    halves = [labelled.where(F.col("label") == c).orderBy(*order).limit(most_rows) for c in classes]
    rows = halves[0].union(halves[1]).select(array_to_vector("features").alias("features"), "label")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=5).fit(rows)
    judged = forest.transform(found.withColumn("features", array_to_vector("features")))
    chance = F.element_at(vector_to_array("probability"), 2)
    return judged.select("doc_id", "start", "end", chance.alias("probability"), (chance >= 0.5).alias("is_secret"))
