"""License notices and license texts in documents, by their likeness to templates.

Texts are normalised to lower-case words, so that line breaks, comment signs
and punctuation do not matter.  A stretch of a text, of any place and size, is
compared with a template by the Dice coefficient of their pairs of neighbouring
words.  Stretches that can reach a given coefficient are those where shared
pairs outweigh the others, which one pass over the shared pairs finds.
"""

from __future__ import annotations

from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Usual notices that put a work under a license, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


WORD_ENDS = r"[^\p{L}\p{N}]+"


def notice_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates, notices and whole license texts: ``license`` and ``text``."""
    files = sorted((f for f in resources.files(__package__).joinpath("licenses").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    texts = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files]
    return spark.createDataFrame(NOTICES + texts, "license string, text string")


def word_pairs(text: Column) -> Column:
    """All pairs of neighbouring normalised words of ``text``, each with the ``line`` (from 1) it starts in."""

    def line_words(line: Column, number: Column) -> Column:
        words = F.filter(F.split(line, WORD_ENDS), lambda w: w != "")
        return F.transform(words, lambda w: F.struct((number + 1).alias("line"), w.alias("word")))

    def pairs(words: Column) -> Column:
        firsts = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
        seconds = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
        return F.zip_with(firsts, seconds, lambda a, b: F.struct(a["line"].alias("line"), F.concat_ws(" ", a["word"], b["word"]).alias("pair")))

    # Bound through a lambda, so that the words are cut once.
    words = F.flatten(F.transform(F.split(F.lower(text), "\n"), line_words))
    return F.flatten(F.transform(F.array(words), pairs))


def needed_words(templates: list[list[str]], least_dice: float) -> list[str]:
    """Words of which every text that is like one of the ``templates`` (lists of word pairs) has one.

    A text may lack a certain part of a template's pairs; the words taken
    stand in more of them.  Rare or long words are taken, whichever are fewer.
    """
    counts = Counter(word for pairs in templates for pair in pairs for word in pair.split(" "))
    needed: set[str] = set()
    for pairs in templates:
        choices = []
        for order in (lambda w: (counts[w], w), lambda w: (-len(w), w)):
            taken: set[str] = set()
            left = [set(pair.split(" ")) for pair in pairs]
            for word in sorted(set().union(*left), key=order):
                if len(pairs) - len(left) > len(pairs) * (2 - 2 * least_dice) / (2 - least_dice):
                    break
                taken.add(word)
                left = [pair for pair in left if word not in pair]
            choices.append(taken)
        needed |= min(choices, key=len)
    return sorted(needed)


def like_stretches(hits: Column, wanted: Column, least_dice: float) -> Column:
    """``start`` and ``end`` of the stretches of a text that are like a template of ``wanted`` pairs.

    ``hits`` are the sorted places (``pos``) of pairs that the template has.
    With c shared pairs among h, the coefficient 2c / (h + wanted) reaches
    ``least_dice`` where the sum of 2 - least_dice for each shared pair and
    -least_dice for each other one reaches least_dice * wanted.
    """
    empty = F.array().cast("array<struct<start:int,end:int>>")
    zero = F.lit(0.0)
    start = F.struct(
        F.lit(0).alias("start"), F.lit(0).alias("last"), F.lit(0).alias("end"), F.lit(0).alias("shared"),
        zero.alias("score"), zero.alias("peak"), empty.alias("found"),
    )

    def with_last(state: Column) -> Column:
        alike = state["peak"] >= least_dice * wanted - 1e-9
        return F.when(alike, F.concat(state["found"], F.array(F.struct(state["start"], state["end"])))).otherwise(state["found"])

    def add(state: Column, hit: Column) -> Column:
        pos = hit["pos"]
        rest = state["score"] - least_dice * (pos - state["last"] - 1)
        # A stretch ends where it is worth nothing, has more foreign pairs in a row than a match can have, or a whole template.
        over = (rest <= 0) | (rest < state["peak"] - 2 * (1 - least_dice) * wanted - 1e-9) | (state["shared"] >= wanted)
        score = F.when(over, 0.0).otherwise(rest) + (2 - least_dice)
        higher = over | (score >= state["peak"])
        return F.struct(
            F.when(over, pos).otherwise(state["start"]).alias("start"),
            pos.alias("last"),
            F.when(higher, pos).otherwise(state["end"]).alias("end"),
            F.when(over, 1).otherwise(state["shared"] + 1).alias("shared"),
            score.alias("score"),
            F.when(higher, score).otherwise(state["peak"]).alias("peak"),
            F.when(over, with_last(state)).otherwise(state["found"]).alias("found"),
        )

    return F.aggregate(hits, start, add, with_last)


def license_notices(docs: DataFrame, templates: DataFrame, least_dice: float = 0.8) -> DataFrame:
    """``doc_id``, ``line`` (from 1), ``license`` and ``dice`` of each stretch of text that is like a template.

    ``line`` is where the notice starts; it may stand inside a longer line or
    run over several.  ``templates`` has ``license`` and ``text`` and is small:
    its size bounds what is broadcast.  Of templates that fit the same place,
    the one that explains most of it counts, then the most alike, ties by
    identifier; a notice within a longer one is not named again.  Null and
    empty texts have no notice; equal rows are told apart only by ``doc_id``.
    """
    spark = docs.sparkSession
    known = [(r["license"], [p["pair"] for p in r["pairs"]]) for r in templates.where("text is not null").select("license", word_pairs(F.col("text")).alias("pairs")).collect()]
    known = [(name, pairs) for name, pairs in known if pairs]
    rows = [(i, name, len(pairs), len(set(pairs)), pair) for i, (name, pairs) in enumerate(known) for pair in sorted(set(pairs))]
    shapes = spark.createDataFrame(rows, "template int, license string, wanted int, different int, pair string")
    needed = F.split(F.lit(" ".join(needed_words([pairs for _, pairs in known], least_dice))), " ")

    possible = docs.where(F.arrays_overlap(F.split(F.lower("text"), WORD_ENDS), F.filter(needed, lambda w: w != "")))
    pairs = possible.select("doc_id", F.posexplode(word_pairs(F.col("text"))).alias("pos", "at")).select("doc_id", "pos", "at.line", "at.pair")
    shared = pairs.join(F.broadcast(shapes), "pair")
    hits = F.array_sort(F.collect_list(F.struct("pos", "line", F.xxhash64("pair").alias("pair")))).alias("hits")
    grouped = shared.groupBy("doc_id", "template", "license", "wanted", "different").agg(hits)
    # Too few shared pairs in the whole text are too few in any stretch.
    enough = grouped.where(F.size("hits") >= F.col("wanted") * least_dice / (2 - least_dice) - 1e-9)
    found = enough.withColumn("at", F.explode(like_stretches(F.col("hits"), F.col("wanted"), least_dice)))
    found = found.withColumn("hits", F.filter("hits", lambda h: h["pos"].between(F.col("at.start"), F.col("at.end"))))
    found = found.withColumn("shared", F.size(F.array_distinct("hits.pair")))
    held = F.col("at.end") - F.col("at.start") + 1 - F.size("hits") + F.col("shared")
    found = found.withColumn("dice", 2 * F.col("shared") / (held + F.col("different"))).where(F.col("dice") >= least_dice)
    first = Window.partitionBy("doc_id").orderBy("at.start", F.desc("shared"), F.desc("dice"), "license", "template")
    before = F.max("at.end").over(first.rowsBetween(Window.unboundedPreceding, -1))
    new = found.withColumn("before", before).where("before is null or before < at.end")
    return new.select("doc_id", F.element_at("hits.line", 1).alias("line"), "license", "dice")
