"""Personal data in texts: fixed patterns, and a sequence model that adds to them.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual written forms.  A linear-chain conditional random
field over the shapes of words and of their neighbours, trained from a small
labelled table, finds further ones that the patterns miss, such as phone
numbers without a country code, IPv6 addresses and spelled-out mail addresses.
Every such span holds a digit, an ``@`` or a spelled-out sign, so only the
words around one are decoded; all other words are known to be outside.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OUTSIDE = len(KINDS)
Span = tuple[int, int, int]

EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+@")
# A name starts where the characters before it end, which keeps the search linear.
EMAIL_START = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@")
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGNS = re.compile(r"[0-9@]")
# A digit, an @, or either sign of a mail address spelled out.
HINT = re.compile(r"[0-9@]|[(\[{<](?:at|dot)[)\]}>]|\bdot\b", re.IGNORECASE)
LINE = re.compile(r"[^\n]+")
WORD = re.compile(r"\S+")
# Plain words on either side of a hint that are decoded with it.
AROUND = 4
# How far the words lie apart that decide on each other's kind.
REACH = 3
FEATURES = 1 << 16
# How often each line of the labelled texts is used, with new values.
LINE_COPIES = 12
MARKED = re.compile("⟦([a-z]+):([^⟧]*)⟧")
MARKS = ".,;:!?\"'()[]{}<>*$%&#|"


def luhn(digits: str) -> bool:
    """Whether the digits pass the payment card check sum."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while name := EMAIL_NAME.match(text, at) or EMAIL_START.search(text, at):
        host = EMAIL_HOST.match(text, name.end())
        if host:
            yield name.start(), host.end()
        at = host.end() if host else name.end()


def pattern_spans(text: str | None) -> list[Span]:
    """(kind, start, end) of the written forms that the patterns know, by kind and start."""
    if not text or not SIGNS.search(text):
        return []
    spans = [(0, *s) for s in _emails(text)] if "@" in text else []
    for found in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found[0].split(".")):
            spans.append((1, found.start(), found.end()))
    for found in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", found[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, found.start(), found.end()))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 8 <= len(re.sub("[^0-9]", "", found[0])) <= 15:
                spans.append((3, found.start(), found.end()))
    return spans


def word_features(word: str) -> np.ndarray:
    """Hashed features of a word's shape, one row for each place it can have beside the word to judge."""
    core = word.strip(MARKS)
    shape = re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", core))
    traits = (
        shape,
        re.sub(r"(.)\1+", r"\1", shape),
        core.lower() if core.isalpha() else "",
        re.sub(r"\w+", "a", core),
        f"{min(core.count(':'), 4)} {bool(re.search('[0-9][a-f]|[a-f][0-9]', core))}",
        str(sum(c.isdigit() for c in core)),
        "".join(c if c in MARKS else "" for c in (word[:1], word[-1:])),
    )
    keys = [f"{kind}={trait}".encode("utf-8", "surrogatepass") for kind, trait in enumerate(traits)]
    return np.array([[xxhash.xxh32_intdigest(k, seed=place) % FEATURES for k in keys] for place in range(2 * REACH + 1)])


def _beside(rows: np.ndarray) -> np.ndarray:
    """For each word of a stretch, what it and its neighbours say at their places; both ends are padded by ``REACH``."""
    length = rows.shape[-3] - 2 * REACH
    return np.stack([rows[..., place : place + length, place, :] for place in range(2 * REACH + 1)], axis=-2)


@dataclass
class SpanModel:
    """Weights of (feature, kind) and of one kind following another; the last kind is outside."""

    emissions: np.ndarray
    moves: np.ndarray


def stretches(text: str) -> Iterator[list[re.Match]]:
    """The words of each stretch to decode: hints and the plain words around them, within a line."""
    for line in LINE.finditer(text):
        if not HINT.search(text, *line.span()):
            continue
        words: list[re.Match] = []
        plain = None  # plain words since the last hint
        for word in WORD.finditer(text, *line.span()):
            words.append(word)
            if HINT.search(word[0]):
                plain = 0
            elif plain is None:
                del words[:-AROUND]
            else:
                plain += 1
                if plain == 2 * AROUND:
                    yield words[:-AROUND]
                    words, plain = words[-AROUND:], None
        if plain is not None:
            yield words[: len(words) - max(0, plain - AROUND)]


def _forward(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log sums over all kinds so far, for equally long stretches at once."""
    alpha = [scores[:, 0]]
    for step in range(1, scores.shape[1]):
        alpha.append(np.logaddexp.reduce(alpha[-1][:, :, None] + moves, axis=1) + scores[:, step])
    return np.stack(alpha, axis=1)


def train_spans(labelled: pd.DataFrame, steps: int = 100, penalty: float = 3e-5, least: int = 4) -> SpanModel:
    """Fit the chain to a small table of ``text`` and ``spans`` (lists of kind, start, end).

    A word belongs to a span that covers its middle.  Features seen fewer than
    ``least`` times get no weight, since they would only be learned by heart.
    An empty table gives a model that finds nothing.
    """
    size = len(KINDS) + 1
    model = SpanModel(np.zeros((FEATURES, size)), np.zeros((size, size)))
    by_length: dict[int, list] = defaultdict(list)
    known = {"": 0}
    for text, spans in zip(labelled["text"], labelled["spans"], strict=True):
        for words in stretches(text or ""):
            middles = [(w.start() + w.end()) // 2 for w in words]
            kinds = [next((k for k, a, b in spans if a <= m < b), OUTSIDE) for m in middles]
            numbers = [known.setdefault(w[0], len(known)) for w in words]
            by_length[len(words)].append(([0] * REACH + numbers + [0] * REACH, kinds))
    if not by_length:
        model.emissions[:, OUTSIDE] = 1.0
        return model
    # Each distinct word has one cell per place, whose features are scored once a step.
    features = np.stack([word_features(w) for w in known])
    cells = np.arange(features.shape[0] * features.shape[1]).reshape(features.shape[:2] + (1,))
    batches = [(_beside(cells[np.array([n for n, _ in b])])[..., 0], np.array([k for _, k in b])) for b in by_length.values()]
    total = sum(k.size for _, k in batches)
    uses = np.bincount(np.concatenate([near.ravel() for near, _ in batches]), minlength=cells.size)
    rare = np.bincount(features.ravel(), np.repeat(uses, features.shape[2]), FEATURES) < least
    squares = [np.full_like(model.emissions, 1e-8), np.full_like(model.moves, 1e-8)]
    for _ in range(steps):
        slopes = [penalty * model.emissions, penalty * model.moves]
        said = model.emissions[features].sum(axis=2).reshape(-1, size)
        misses = np.zeros_like(said)
        for near, kinds in batches:
            scores = said[near].sum(axis=2)
            ahead = _forward(scores, model.moves)
            behind = _forward(scores[:, ::-1], model.moves.T)[:, ::-1] - scores
            whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            miss = np.exp(ahead + behind - whole) - np.eye(size)[kinds]
            for kind in range(size):
                misses[:, kind] += np.bincount(near.ravel(), np.repeat(miss[..., kind].ravel(), near.shape[2]), len(said))
            if kinds.shape[1] > 1:
                pair = ahead[:, :-1, :, None] + model.moves + (scores + behind)[:, 1:, None, :] - whole[..., None]
                slopes[1] += np.exp(pair).sum(axis=(0, 1)) / total
                np.add.at(slopes[1], (kinds[:, :-1], kinds[:, 1:]), -1 / total)
        for kind in range(size):
            slopes[0][:, kind] += np.bincount(features.ravel(), np.repeat(misses[:, kind] / total, features.shape[2]), FEATURES)
        slopes[0][rare] = 0
        for part, slope, square in zip((model.emissions, model.moves), slopes, squares, strict=True):
            square += slope**2
            part -= 0.3 * slope / np.sqrt(square)
    return model


def decode(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Most likely kinds (Viterbi) of equally long stretches at once."""
    best, came = scores[:, 0], []
    for step in range(1, scores.shape[1]):
        ways = best[:, :, None] + moves
        came.append(ways.argmax(axis=1))
        best = ways.max(axis=1) + scores[:, step]
    path = [best.argmax(axis=1)]
    for back in reversed(came):
        path.append(back[np.arange(len(back)), path[-1]])
    return np.stack(path[::-1], axis=1)


def model_spans(texts: list[str | None], model: SpanModel) -> list[list[Span]]:
    """Spans of each text by the model: neighbouring words of one kind, without outer marks."""
    by_length: dict[int, list] = defaultdict(list)
    known: dict[str, np.ndarray] = {}

    def weights(word: str) -> np.ndarray:
        if word not in known:
            known[word] = model.emissions[word_features(word)].sum(axis=1)
        return known[word]

    for row, text in enumerate(texts):
        for words in stretches(text or ""):
            edge = [weights("")] * REACH
            scores = _beside(np.stack([*edge, *(weights(w[0]) for w in words), *edge])).sum(axis=1)
            by_length[len(words)].append((row, [w.span() for w in words], scores))
    spans: list[list[Span]] = [[] for _ in texts]
    for group in by_length.values():
        kinds = decode(np.array([scores for *_, scores in group]), model.moves)
        for (row, words, _), path in zip(group, kinds.tolist(), strict=True):
            first = 0
            for last in range(1, len(path) + 1):
                if last == len(path) or path[last] != path[first]:
                    if path[first] != OUTSIDE:
                        a, b = _trimmed(texts[row], words[first][0], words[last - 1][1])
                        if HINT.search(texts[row], a, b):
                            spans[row].append((path[first], a, b))
                    first = last
    return spans


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without outer marks; a bracket that closes within it stays."""
    held = text[start:end].rstrip(MARKS)
    inner = held.lstrip(MARKS if held.find(")") < 0 else MARKS.replace("(", ""))
    return start + len(held) - len(inner), start + len(held)


def find_spans(texts: list[str | None], model: SpanModel) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern spans of each text, and all spans: the model adds those that touch no pattern span."""
    base = [pattern_spans(t) for t in texts]
    every = []
    for known, more in zip(base, model_spans(texts, model), strict=True):
        taken = {place for _, a, b in known for place in range(a, b)}
        new = [s for s in more if taken.isdisjoint(range(s[1], s[2]))]
        every.append(sorted({*known, *new}))
    return base, every


def written(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def labelled_lines(copies: int = LINE_COPIES, seed: int = 4) -> pd.DataFrame:
    """Made-up lines as ``text`` with the ``spans`` of the personal data in them, between some plain words."""
    rnd = random.Random(seed)
    plain = ["".join(rnd.choice(["bcdfglmnprst", "aeiou"][i % 2]) for i in range(rnd.randrange(2, 10))) for _ in range(400)]
    draws = {"#": lambda: rnd.choice("0123456789"), "~": lambda: rnd.choice(plain), "^": lambda: f"{rnd.getrandbits(16):x}"}
    rows = []
    for line in (resources.files("crashflow.llm") / "labelled_personal_data.txt").read_text(encoding="utf-8").splitlines():
        for _ in range(0 if line.startswith("# ") else copies):
            sides = [" ".join(rnd.choices(plain, k=rnd.randrange(5))) for _ in range(2)]
            drawn = re.sub("[#~^]", lambda sign: draws[sign[0]](), f"{sides[0]} {line} {sides[1]}")
            text, spans, at = "", [], 0
            for found in MARKED.finditer(drawn):
                text += drawn[at : found.start()]
                spans.append((KINDS.index(found[1]), len(text), len(text) + len(found[2])))
                text, at = text + found[2], found.end()
            rows.append((text + drawn[at:], spans))
    return pd.DataFrame(rows, columns=["text", "spans"])


def personal_data(docs: DataFrame, labelled: pd.DataFrame) -> DataFrame:
    """Personal data of every document.

    ``labelled`` is a small table of ``text`` and ``spans`` to train from.
    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` of
    the patterns; ``base_sha256`` of the written pattern spans; and
    ``spans``, all spans written out by kind and start.  Positions count
    characters, ends are exclusive.  Null texts count as empty; equal rows
    give equal rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_spans(labelled))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            base, every = find_spans(frame["text"].tolist(), shared.value)
            out = pd.DataFrame({"doc_id": frame["doc_id"]})
            for kind, name in enumerate(KINDS):
                out[f"n_{name}"] = [sum(s[0] == kind for s in spans) for spans in base]
            out["base_sha256"] = [hashlib.sha256(written(s).encode()).hexdigest() for s in base]
            out["spans"] = [written(s) for s in every]
            yield out

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInPandas(search, f"doc_id long, {counts}, base_sha256 string, spans string")


def masked(docs: DataFrame, labelled: pd.DataFrame) -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans are replaced together.  All other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_spans(labelled))

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text, spans in zip(texts, find_spans(texts.tolist(), shared.value)[1], strict=True):
                parts, at = [], 0
                for kind, start, end in sorted(spans, key=lambda s: s[1:]):
                    if start >= at:
                        parts += [text[at:start], f"[{KINDS[kind]}]"]
                    at = max(at, end)
                out.append("".join(parts) + text[at:] if spans else text)
            yield pd.Series(out, dtype=object)

    return docs.withColumn("text", mask("text"))
