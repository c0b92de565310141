"""Which register records and city accidents describe one event, although ids and spellings differ.

Probabilistic record linkage.  Only records and accidents at most an hour
apart are compared, and where both positions are known only those within a
kilometre.  Each pair becomes a pattern of agreement levels.

No labelled pairs are needed.  Comparing the records also as if they had
happened whole weeks later pairs them with strangers only, which shows how often
strangers agree on each level and how many pairs are chance.  How often true
matches agree is then learned by expectation maximisation.  Among competing
pairs the likeliest wins, so nobody is matched twice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.functions.values import haversine_m
from crashflow.operators.proximity import Grid, max_abs_lat
from crashflow.plans.accidents import current, position_fields, prop, time_field

MOST_MINUTES = 60
MOST_METRES = 1000.0
# A missing value: says nothing about the pair.
UNKNOWN = -1
# Shifts, in weeks, that pair records with strangers.
STRANGER_WEEKS = [1, 2, 3, 4]
# First guesses of how often matches and strangers have each level; the best level comes first.
FIRST_GUESS = {
    "time": ([0.5, 0.3, 0.15, 0.05], [0.08, 0.17, 0.5, 0.25]),
    "distance": ([0.6, 0.35, 0.05], [0.03, 0.12, 0.85]),
    "address": ([0.9, 0.08, 0.02], [0.01, 0.09, 0.9]),
    "category": ([0.95, 0.05], [0.3, 0.7]),
    "brands": ([0.9, 0.05, 0.05], [0.03, 0.27, 0.7]),
    "casualties": ([0.85, 0.1, 0.05], [0.5, 0.45, 0.05]),
}
# How many pairs a first guess weighs as much as.
GUESS_WEIGHT = 10
FIELDS = list(FIRST_GUESS)


def _clean(text: Column) -> Column:
    return F.replace(F.lower(F.trim(text)), F.lit("ё"), F.lit("е"))


def _comparable(rows: DataFrame) -> DataFrame:
    """Adds address words and house number, and brands in a fixed order; a blank text counts as missing."""
    address = _clean(F.col("address"))
    words = F.regexp_extract_all(address, F.lit(r"(\p{L}{4,})"), F.lit(1))
    brands = F.array_sort(F.transform(F.filter("brands", lambda b: b.isNotNull()), _clean))
    return rows.select(
        "id", "t", "lat", "long", "injured", "dead", F.nullif(_clean(F.col("category")), F.lit("")).alias("category"),
        F.when(F.size(words) > 0, words).alias("street"),
        F.nullif(F.regexp_extract(address, r"(\d+)", 1), F.lit("")).alias("house"),
        F.when(F.size(brands) > 0, brands).alias("brands"),
    )


def _levels(*conditions: Column) -> Column:
    """The number of the first condition that holds, the next number if none does, ``UNKNOWN`` if all are null."""
    level = F.lit(len(conditions))
    for i, condition in reversed(list(enumerate(conditions))):
        level = F.when(condition, i).otherwise(level)
    known = F.coalesce(*conditions).isNotNull()
    return F.when(known, level).otherwise(UNKNOWN)


def _compared(pairs: DataFrame) -> DataFrame:
    """Both ids of each pair with its levels and the ``weeks`` the record was shifted; pairs too far apart are dropped."""
    minutes = F.abs(F.timestamp_diff("SECOND", F.col("r.t"), F.col("a.t"))) / 60
    ends = [F.col(f"{side}.{c}") for side in "ra" for c in ("lat", "long")]
    metres = F.when(~F.exists(F.array(*ends), F.isnull), haversine_m(*ends))
    near = pairs.withColumn("minutes", minutes).where(F.col("minutes") <= MOST_MINUTES)
    near = near.withColumn("metres", metres).where(F.coalesce(F.col("metres") <= MOST_METRES, F.lit(True)))
    street = F.exists("r.street", lambda x: F.exists("a.street", lambda y: F.levenshtein(x, y) <= 1))
    house = F.col("r.house") == F.col("a.house")
    same = F.col("r.brands") == F.col("a.brands")
    injured, dead = (F.col(f"r.{c}") == F.col(f"a.{c}") for c in ("injured", "dead"))
    return near.select(
        F.col("r.id").alias("record_id"), F.col("a.id").alias("properties_id"), F.col("r.weeks").alias("weeks"), "minutes", "metres",
        _levels(*[F.col("minutes") <= m for m in (5, 15, 45)]).alias("time"),
        _levels(*[F.col("metres") <= m for m in (150, 350)]).alias("distance"),
        _levels(F.coalesce(street & house, street, house), F.coalesce(street | house, street, house)).alias("address"),
        _levels(F.col("r.category") == F.col("a.category")).alias("category"),
        _levels(same, F.arrays_overlap("r.brands", "a.brands")).alias("brands"),
        _levels(F.coalesce(injured & dead, injured, dead), F.coalesce(injured | dead, injured, dead)).alias("casualties"),
    )


def candidate_pairs(records: DataFrame, accidents: DataFrame) -> DataFrame:
    """All pairs that may match, compared, each once for every shift of the records.

    Both sides meet by the hour, and by a grid cell where both positions are
    known.  The few rows without a position meet all others of their hours.
    Every record is copied up to 135 times, which Spark's size estimates leave
    out, so the joins ask for a shuffle; otherwise the copies would be
    broadcast from the driver's memory.
    """
    grid = Grid(MOST_METRES, max_abs_lat(accidents))
    hour = F.floor(F.unix_seconds(F.col("t").cast("timestamp")) / 3600)
    placed = F.col("lat").isNotNull() & F.col("long").isNotNull()
    shifted = records.withColumn("weeks", F.explode(F.array(*map(F.lit, [0, *STRANGER_WEEKS]))))
    shifted = shifted.withColumn("t", F.col("t") + F.make_dt_interval(7 * F.col("weeks")))
    r = shifted.select(F.explode(F.sequence(hour - 1, hour + 1)).alias("hour"), F.struct("*").alias("r"), placed.alias("r_placed"))
    a = accidents.select(hour.alias("hour"), F.struct("*").alias("a"), placed.alias("a_placed"))
    r_cells = r.where("r_placed").select("*", F.inline(grid.block(F.col("r.lat"), F.col("r.long"))))
    a_cells = a.where("a_placed").select("*", grid.lat_cell(F.col("a.lat")).alias("cell_lat"), grid.lon_cell(F.col("a.long")).alias("cell_lon"))
    near = r_cells.join(a_cells.hint("merge"), ["hour", "cell_lat", "cell_lon"]).select("r", "a")
    unplaced = r.where("NOT r_placed").join(a.hint("merge"), "hour").select("r", "a")
    other = r.where("r_placed").join(a.where("NOT a_placed").hint("merge"), "hour").select("r", "a")
    return _compared(near.union(unplaced).union(other))


def match_probabilities(patterns: list[tuple[tuple[int, ...], int, int]], rounds: int = 100) -> list[float]:
    """The chance of a match for each pattern of levels, from how often it occurs among pairs and among strangers.

    Pairs with and without known positions have shares of matches of their
    own, since all strangers of an hour are among the latter.
    """
    levels = np.array([p for p, _, _ in patterns]).reshape(-1, len(FIELDS))
    pairs = np.array([n for _, n, _ in patterns], float)
    strangers = np.array([n for _, _, n in patterns], float) / len(STRANGER_WEEKS)
    group = (levels[:, FIELDS.index("distance")] == UNKNOWN).astype(int)
    by_chance = (np.bincount(group, strangers, 2) + 0.1) / (np.bincount(group, pairs, 2) + 0.2)
    share = np.clip(1 - by_chance, 0.001, 0.999)[group]

    def frequencies(column: np.ndarray, weights: np.ndarray, guess: list[float]) -> np.ndarray:
        known = column != UNKNOWN
        found = np.bincount(column[known], weights[known], len(guess)) + GUESS_WEIGHT * np.array(guess)
        return found / found.sum()

    match = [np.array(of_match) for of_match, _ in FIRST_GUESS.values()]
    other = [frequencies(c, strangers * len(STRANGER_WEEKS), guess) for c, (_, guess) in zip(levels.T, FIRST_GUESS.values(), strict=True)]
    for _ in range(rounds):
        odds = np.log(share) - np.log1p(-share)
        for c, m, o in zip(levels.T, match, other, strict=True):
            odds += np.where(c != UNKNOWN, np.log(m[c] / o[c]), 0.0)
        chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        match = [frequencies(c, pairs * chance, guess) for c, (guess, _) in zip(levels.T, FIRST_GUESS.values(), strict=True)]
    return chance.tolist()


def cross_feed_matches(feed: DataFrame, register: DataFrame, least: float = 0.5) -> DataFrame:
    """``record_id``, ``properties_id`` and ``probability`` of every match; no record or accident has two."""
    accidents = current(
        feed, **position_fields(), t=time_field(), address=prop("address"), category=prop("category"),
        brands=prop("vehicles.brand"), injured=prop("injured_count"), dead=prop("dead_count"),
    ).withColumnRenamed("properties_id", "id")
    noted = register.withColumn("t", F.try_to_timestamp(F.trim("happened"), F.lit("yyyy-MM-dd HH:mm")).cast("timestamp_ntz"))
    sides = [_comparable(rows.where(F.col("t").isNotNull())).checkpoint() for rows in (noted.withColumnRenamed("record_id", "id"), accidents)]
    pairs = candidate_pairs(*sides).checkpoint()
    own = F.col("weeks") == 0
    counts = pairs.groupBy(*FIELDS).agg(F.count(F.when(own, 1)).alias("pairs"), F.count(F.when(~own, 1)).alias("strangers"))
    patterns = [(tuple(r[f] for f in FIELDS), r["pairs"], r["strangers"]) for r in counts.orderBy(*FIELDS).collect()]
    chances = match_probabilities(patterns) if patterns else []
    table = [(*p, chance) for (p, _, _), chance in zip(patterns, chances, strict=True) if chance >= least]
    spark = feed.sparkSession
    likely = pairs.where(own).join(spark.createDataFrame(table, ", ".join(f"{f} int" for f in FIELDS) + ", probability double"), FIELDS)
    # The order in which pairs win is the same seen from both sides.
    merit = F.struct("probability", -F.coalesce("metres", F.lit(MOST_METRES)), -F.col("minutes"), "record_id", "properties_id").alias("merit")
    waiting, found = likely.select("record_id", "properties_id", merit).checkpoint(), []
    while not waiting.isEmpty():
        best = [waiting.groupBy(key).agg(F.max("merit").alias("merit")).select("merit") for key in ("record_id", "properties_id")]
        won = best[0].intersect(best[1]).select("merit.*").checkpoint()
        found.append(won.select("record_id", "properties_id", "probability"))
        for key in ("record_id", "properties_id"):
            waiting = waiting.join(won.select(key), key, "left_anti")
        waiting = waiting.select("record_id", "properties_id", "merit").checkpoint()
    matches = spark.createDataFrame([], "record_id long, properties_id long, probability double")
    for some in found:
        matches = matches.union(some)
    return matches
