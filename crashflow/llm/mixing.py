"""Mixing of text sources to target weights.

Targets are words per source.  Equal blocks of words are allotted to the
sources, and within a source to its shards, by Sainte-Laguë apportionment:
the n-th block of a party costs it the quotient weight / (2n - 1), and the
highest quotients win.  Each shard then takes its whole blocks from a line
of its documents in seeded order, starting at a seeded block and running on
from the beginning when the line ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashflow.llm.storage import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of ``text``; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def capped_shares(parties: DataFrame, total: Column, cap: Column) -> DataFrame:
    """Add ``target``: ``total`` shared by ``weight``, no party above its ``cap``.

    What a capped party cannot take is shared among the others by weight
    until none is above its cap.  In the order of cap per weight the capped
    parties come first, so one running sum finds where capping ends.
    """
    ranked = parties.withColumns({"_cap": cap, "_total": total})
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0))) / F.sum("weight").over(onward)
    levels = ranked.withColumn("_level", level)
    # The level rises over the capped parties and falls behind them, so the highest one is where capping ends.
    highest = F.coalesce(F.max("_level").over(Window.partitionBy()), F.lit(0.0))
    target = F.least(F.col("_cap").cast("double"), F.col("weight") * highest)
    return levels.withColumn("target", target).drop("_cap", "_total", "_level")


def apportion(parties: DataFrame, group: list[str], key: str, weight: str, seats: str) -> DataFrame:
    """Add ``quota``: whole ``seats`` of each group dealt by the highest quotients of ``weight``.

    The exact share bounds what a party can get, so only the few seats in
    doubt are ranked: at most three a party, however many seats there are.
    """
    within = Window.partitionBy(*group)
    share = F.col(seats) * F.col(weight) / F.col("_sum")
    slack = F.col("_parties") * F.col(weight) / F.col("_sum") / 2 + 0.5
    bounded = (
        parties.withColumns({"_sum": F.nullif(F.sum(weight).over(within), F.lit(0)), "_parties": F.count("*").over(within)})
        .withColumn("_sure", F.when(F.col("_sum") > 0, F.greatest(F.lit(0), F.ceil(share - slack))).otherwise(0).cast("long"))
        .withColumn("_most", F.when(F.col(weight) > 0, F.greatest(F.col("_sure"), F.floor(share + slack))).otherwise(0).cast("long"))
        .withColumn("_left", F.col(seats) - F.sum("_sure").over(within))
    )
    seat = F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most"))))
    quotients = bounded.withColumn("_seat", seat).withColumn("_quotient", F.col(weight) / (2 * F.col("_seat") - 1))
    place = F.row_number().over(within.orderBy(F.col("_quotient").desc_nulls_last(), F.col(key).asc_nulls_last()))
    won = (F.col("_seat").isNotNull() & (F.col("_place") <= F.col("_left"))).cast("long")
    return (
        quotients.withColumn("_place", place)
        .groupBy(*parties.columns)
        .agg((F.max("_sure") + F.sum(won)).alias("quota"))
    )


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """Add ``weight``: the values of ``cycle`` in turn, sources by code point and null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, (place - 1) % len(cycle)))


def mix_sources(
    docs: DataFrame,
    cycle: tuple[int, ...] = (5, 2, 1),
    budget: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 8,
    least_shards: int = 256,
    shard_documents: int = 100_000,
    seed: int = 17,
) -> DataFrame:
    """How many words a weighted mix takes from each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  The mix holds ``budget`` times all words.  Returns ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` (both of its source)
    and ``taken``, which counts repeated words each time and is at most
    ``most_repeats`` times ``size``.  A null source is a source of its own;
    null and empty texts have no words and give none.  Equal rows are
    separate documents.  An empty table gives an empty result.

    A shard's documents are lined up in one task, so the number of shards
    grows with the documents: about ``shard_documents`` of them share one.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    shards = max(least_shards, -(-sizes.count() // shard_documents))
    sized = sizes.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(shards)).cast("int"))
    lines = sized.groupBy("source", "shard").agg(F.sum("size").alias("line"))
    sources = lines.groupBy("source").agg(F.sum("line").alias("source_size"))
    weighted = cycled_weights(sources, cycle)
    everything = F.sum("source_size").over(Window.partitionBy())
    targets = capped_shares(weighted, budget * everything, most_repeats * F.col("source_size"))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(targets.withColumn("blocks", blocks), [], "source", "target", "blocks")

    words = F.least(F.col("quota") * block_words, most_repeats * F.col("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    planned = quotas.withColumn("passes", passes.cast("long")).select(
        F.col("source").alias("s"), "source_size", "target", "passes",
        F.round((words - F.col("passes") * F.col("source_size")) / block_words).cast("long").alias("rest"),
    )
    parties = lines.join(F.broadcast(planned), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = stored(apportion(parties, ["source"], "shard", "line", "rest"), "mix-plan")

    first = F.pmod(F.xxhash64(F.lit(seed), F.col("source"), F.col("shard")), F.greatest(F.lit(1), F.ceil(F.col("line") / block_words)))
    dealt = sized.join(
        plan.select(
            F.col("source").alias("s"), F.col("shard").alias("k"), "source_size", "target", "passes", "line",
            F.coalesce(first * block_words, F.lit(0)).alias("start"),
            F.least(F.col("quota") * block_words, F.col("line")).alias("span"),
        ),
        F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("k")),
    )
    seeded = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), "doc_id", "size")
    placed = dealt.withColumn("end", F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, 0)))

    def inside(shift: Column) -> Column:
        low = F.greatest(F.col("end") - F.col("size"), F.col("start") - shift)
        high = F.least(F.col("end"), F.col("start") + F.col("span") - shift)
        return F.greatest(F.lit(0), high - low)

    taken = F.col("passes") * F.col("size") + inside(F.lit(0)) + inside(F.col("line"))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
