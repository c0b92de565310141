"""Document quality by ordinal regression on graded ratings.

A cumulative-link model has one weight per hashed text feature, shared by
all grades, and ordered thresholds between the grades:
``P(grade <= k) = sigmoid(threshold_k - score)``.  The score of a document
adds the weights of the words it holds (each once), the mean weight of the
written shapes of all its words, such as ``AAA!!`` or ``|``, and a weight for
the share of words that repeat the one before.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGES = ".,;:!?\"'()[]{}*$%&#|"
SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a"), (re.compile(r"\d+"), "0"))
# Features of shapes are hashed into a range behind those of words.
FIRST_SHAPE = 1 << 32
# Feature of the share of words that repeat the one before.
REPEATS = 1 << 33
# Words remembered per task; the memory is emptied when full.
REMEMBERED_WORDS = 500_000


def word_feature(word: str) -> int:
    """Hashed feature of a word without case and outer punctuation."""
    return xxhash.xxh32_intdigest(word.strip(EDGES).lower().encode("utf-8", "surrogatepass"))


def shape_feature(word: str) -> int:
    """Hashed feature of a word's written shape: runs of letters or digits become one sign."""
    for pattern, sign in SHAPES:
        word = pattern.sub(sign, word)
    return FIRST_SHAPE + xxhash.xxh32_intdigest(word[:8].encode("utf-8", "surrogatepass"))


@dataclass
class GradeModel:
    """Fitted weights by hashed feature, and the ordered thresholds."""

    weights: dict[int, float]
    thresholds: list[float]


class _Weights(dict):
    """Remembers (feature, its weight, weight of the shape) of the words seen."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[int, float, float]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        feature = word_feature(word)
        found = feature, self.weights.get(feature, 0.0), self.weights.get(shape_feature(word), 0.0)
        self[word] = found
        return found


def text_score(text: str | None, weights: _Weights) -> float:
    """The linear score of a whole text; 0 without words."""
    words = (text or "").split()
    if not words:
        return 0.0
    counts = Counter(words)
    values = [weights[w] for w in counts]
    shapes = sum(v[2] * n for v, n in zip(values, counts.values(), strict=True))
    shapes += weights.weights.get(REPEATS, 0.0) * sum(map(eq, words, words[1:]))
    return sum({v[0]: v[1] for v in values if v[1]}.values()) + shapes / len(words)


def text_features(text: str | None) -> tuple[list[int], list[float]]:
    """The features of a whole text and their amounts."""
    words = (text or "").split()
    counts = Counter(words)
    known = {word_feature(w) for w in counts}
    shapes: Counter = Counter({REPEATS: sum(map(eq, words, words[1:]))})
    for word, n in counts.items():
        shapes[shape_feature(word)] += n
    return [*known, *shapes], [1.0] * len(known) + [n / max(1, len(words)) for n in shapes.values()]


def training_rows(docs: DataFrame, ratings: DataFrame, rows_per_grade: int) -> pd.DataFrame:
    """A bounded sample of rated documents: up to ``rows_per_grade`` of each grade."""
    rated = ratings.where("doc_id is not null and grade is not null").select("doc_id", "grade").distinct()
    grades = [r["grade"] for r in rated.select("grade").distinct().orderBy("grade").collect()]
    picked = [
        rated.where(F.col("grade") == g).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_grade) for g in grades
    ]
    if not picked:
        return pd.DataFrame({"grade": [], "features": []})
    sample = picked[0]
    for more in picked[1:]:
        sample = sample.union(more)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [text_features(t) for t in frame["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"],
                    "grade": frame["grade"],
                    "features": [np.array(r[0], np.int64).tobytes() for r in rows],
                    "amounts": [np.array(r[1], np.float32).tobytes() for r in rows],
                }
            )

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = texts.mapInPandas(extract, "doc_id long, grade int, features binary, amounts binary")
    table = found.toPandas().sort_values("doc_id", ignore_index=True)
    # Lists of numbers travel to the driver as bytes, which it reads at once.
    for name, kind in (("features", np.int64), ("amounts", np.float32)):
        table[name] = [np.frombuffer(values, kind) for values in table[name]]
    return table


def fit_grades(rows: pd.DataFrame, least_documents: int = 8, penalty: float = 3e-4, steps: int = 400) -> GradeModel:
    """Fit shared weights and ordered thresholds by maximum likelihood with an absolute penalty.

    The penalty leaves words without a clear meaning at weight 0, so that
    texts do not gather a score from their length; shapes, which count by
    their share of the text, carry none.
    A feature needs ``least_documents`` training documents to get a weight.
    With fewer than two grades there is nothing to learn: all weights are 0.
    """
    grades = np.unique(rows["grade"]) if len(rows) else np.array([])
    if len(grades) < 2:
        return GradeModel({}, [])
    y = np.searchsorted(grades, rows["grade"])
    row = np.repeat(np.arange(len(rows)), rows["features"].str.len())
    names, column, support = np.unique(np.concatenate(rows["features"].tolist()), return_inverse=True, return_counts=True)
    amount = np.concatenate(rows["amounts"].tolist()).astype(np.float64)
    known = support >= least_documents
    place = np.cumsum(known) - 1
    row, amount, column = row[known[column]], amount[known[column]], place[column[known[column]]]
    names = names[known]

    share = np.array([(y <= k).mean() for k in range(len(grades) - 1)])
    first, gaps = np.log(share / (1 - share))[0], np.log(np.maximum(np.diff(np.log(share / (1 - share))), 1e-3))
    parameters = np.concatenate((np.zeros(len(names)), [first], gaps))
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    n = len(names)
    penalties = np.where(names < FIRST_SHAPE, penalty, 0.0)
    each = np.arange(len(y))
    for step in range(1, steps + 1):
        score = np.bincount(row, parameters[column] * amount, len(y))
        bounds = np.cumsum(np.concatenate(([parameters[n]], np.exp(parameters[n + 1 :]))))
        below = 1 / (1 + np.exp(np.clip(score[:, None] - bounds, -40, 40)))
        ladder = np.hstack((np.zeros((len(y), 1)), below, np.ones((len(y), 1))))
        slopes = ladder * (1 - ladder)
        chance = np.maximum(ladder[each, y + 1] - ladder[each, y], 1e-12)
        by_score = (slopes[each, y + 1] - slopes[each, y]) / chance
        by_bound = np.zeros(len(bounds))
        for k in range(len(bounds)):
            by_bound[k] = -((slopes[:, k + 1] / chance)[y == k].sum() - (slopes[:, k + 1] / chance)[y == k + 1].sum())
        tail = np.cumsum(by_bound[::-1])[::-1]
        gradient = np.concatenate(
            (np.bincount(column, by_score[row] * amount, n) / len(y), [tail[0] / len(y)], tail[1:] * np.exp(parameters[n + 1 :]) / len(y))
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        rate = 0.05 * min(1.0, 2 * (1 - step / (steps + 1)))
        pace = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        parameters -= pace * mean / (1 - 0.9**step)
        parameters[:n] = np.sign(parameters[:n]) * np.maximum(np.abs(parameters[:n]) - pace[:n] * penalties, 0)
    bounds = np.cumsum(np.concatenate(([parameters[n]], np.exp(parameters[n + 1 :]))))
    used = np.flatnonzero(parameters[:n])
    return GradeModel(dict(zip(names[used].tolist(), parameters[used].tolist(), strict=True)), bounds.tolist())


def train_grades(docs: DataFrame, ratings: DataFrame, rows_per_grade: int = 2000) -> GradeModel:
    """Fit on at most ``rows_per_grade`` rated documents of each grade.

    ``ratings`` has ``doc_id`` and an integer ``grade``, worst first.
    """
    return fit_grades(training_rows(docs, ratings, rows_per_grade))


def graded(docs: DataFrame, model: GradeModel) -> DataFrame:
    """All columns of ``docs`` plus the struct ``_grade``: expected grade and chance of the top one.

    Grades count from 0.  Null and empty texts have the score 0; a model
    without thresholds gives every document grade 0 and the chance 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, top double")
    def grade(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = _Weights(shared.value.weights)
        bounds = np.array(shared.value.thresholds)
        for text in texts:
            score = np.array([text_score(t, weights) for t in text]).reshape(-1, 1)
            above = 1 - 1 / (1 + np.exp(np.clip(score - bounds, -40, 40)))
            top = above[:, -1] if len(bounds) else np.ones(len(text))
            yield pd.DataFrame({"expected": above.sum(axis=1), "top": top})

    return docs.withColumn("_grade", grade("text"))


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from yes/no labels: 0 toxic, 1 poor, 2 good; rows with a null label have none."""
    grade = F.when(F.col("toxic") == 1, 0).when((F.col("toxic") == 0) & (F.col("quality") == 0), 1)
    grade = grade.when((F.col("toxic") == 0) & (F.col("quality") == 1), 2)
    return labels.select("doc_id", grade.cast("int").alias("grade"))
