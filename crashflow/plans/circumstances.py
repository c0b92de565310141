"""Combinations of circumstances that make accidents deadly.

Every set of circumstances that enough accidents share is counted, with the
fatal accidents among them.  Sets grow by one circumstance per step: each
accident keeps, for every frequent set it has, the circumstances that may
still join it, and accidents for which these are the same are added up before
the next step.  So the rows of a step are distinct remainders, not accidents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.functions.values import count_if, fatal
from crashflow.plans.accidents import current, distinct_elements, people_of, prop

LEAST_PERCENT = 1


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("accidents", "fatal")]


def _labelled(name: str, values: Column) -> Column:
    return F.transform(values, lambda v: F.concat(F.lit(f"{name}="), v))


def circumstance_sets(feed: DataFrame) -> DataFrame:
    """``items``, the sorted circumstances of current accidents, with the ``accidents`` and ``fatal`` ones that have just these."""
    fields = {"light": "light", "category": "category", "weather": "weather", "road": "road_conditions", "nearby": "nearby"}
    people = {name: prop(name) for name in ("vehicles", "participants")}
    acc = current(feed, dead=prop("dead_count"), **{k: prop(v) for k, v in fields.items()}, **people)
    violations = F.flatten(F.transform(people_of(), lambda p: F.coalesce(p["person"]["violations"], F.array().cast("array<string>"))))
    items = F.concat(
        *[_labelled(name, F.array(name)) for name in ("light", "category")],
        *[_labelled(name, distinct_elements(name)) for name in ("weather", "road", "nearby")],
        _labelled("violation", violations),
    )
    known = F.array_sort(F.array_distinct(F.filter(items, lambda i: i.isNotNull())))
    return acc.groupBy(known.alias("items")).agg(F.count("*").alias("accidents"), count_if(fatal(F.col("dead"))).alias("fatal"))


def fatal_circumstances(feed: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Every combination of circumstances in at least ``least_percent`` of the current accidents, and how deadly it is.

    ``lift`` compares its share of fatal accidents with that of all accidents;
    it is null where no accident was fatal.
    """
    sets = circumstance_sets(feed).checkpoint()
    total = sets.agg(*_sums()).first()
    enough = F.col("accidents") * 100 >= F.lit(least_percent * (total["accidents"] or 0))
    single = sets.select(F.explode("items").alias("item"), "accidents", "fatal").groupBy("item").agg(*_sums()).where(enough)
    # An accident has a few circumstances, so at most a few hundred can reach a hundredth of all accidents.
    names = F.array(*[F.lit(r["item"]) for r in single.select("item").sort("item").collect()]).cast("array<string>")
    numbers = F.transform(F.array_intersect("items", names), lambda i: F.array_position(names, i).cast("int"))
    rest = sets.select(F.array().cast("array<int>").alias("held"), numbers.alias("open"), "accidents", "fatal")
    found = []
    while True:
        rest = rest.where(F.size("open") > 0).groupBy("held", "open").agg(*_sums()).checkpoint()
        if rest.isEmpty():
            break
        longer = rest.select("held", F.explode("open").alias("next"), "accidents", "fatal")
        frequent = longer.groupBy("held", "next").agg(*_sums()).where(enough).checkpoint()
        found.append(frequent.select(F.concat("held", F.array("next")).alias("held"), "accidents", "fatal"))
        joining = frequent.groupBy("held").agg(F.collect_list("next").alias("joining"))
        kept = rest.join(joining, "held").withColumn("open", F.array_intersect("open", "joining"))
        rest = kept.select("held", "open", F.posexplode("open").alias("place", "next"), "accidents", "fatal").select(
            F.concat("held", F.array("next")).alias("held"),
            F.expr("slice(open, place + 2, size(open))").alias("open"),
            "accidents",
            "fatal",
        )
    every = reduce(DataFrame.unionByName, found) if found else rest.select("held", "accidents", "fatal")
    share = F.col("fatal") / F.col("accidents")
    return every.select(
        F.array_join(F.transform("held", lambda i: F.element_at(names, i)), " & ").alias("circumstances"),
        "accidents",
        "fatal",
        share.alias("fatal_share"),
        (share / F.lit((total["fatal"] or 0) / (total["accidents"] or 1) or None).cast("double")).alias("lift"),
    )
