"""Merkle manifest of a dataset: one root digest for all records, and a proof for each.

Records are the leaves.  Within a group, runs of neighbouring nodes are hashed
together, level by level, until one digest is left; the digests of all groups
are hashed in the same way to the root.

A record's proof holds the digests beside its path to the root.  Proofs are
built by pointer jumping: every inner node starts with the siblings on the
step to its parent and a pointer there; a self-join then appends what the
node at the pointer holds and takes over its pointer, so each round doubles
the distance covered.  Records join last, with the finished proof of their
parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashflow.llm.storage import stored
from crashflow.operators.numbering import number_rows

# The tree over the groups' digests; those of the groups are named by their first record's number, from 1.
TOP_TREE = 0
STEPS = "array<struct<left: binary, right: binary>>"


def record_digest(*fields: Column) -> Column:
    """Hexadecimal SHA-256 of fields of any type: ``-`` for null, else byte count, ``:`` and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column, proof: Column) -> Column:
    """The root digest that ``leaf`` gives with ``proof``; other than the stored root if the record was changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(_hex(step["left"]), node, _hex(step["right"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["left"]), _hex(step["right"]))), ""), 256)


def _hash_levels(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame | None]:
    """Hash ``nodes`` (tree, place, size, digest; places from 0) to one node per tree.

    Returns these, and for every node below them its siblings and its parent.
    """
    level, tops, steps = 0, [], []
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(level).alias("level"), "digest"))
        longest = nodes.agg(F.max("size")).first()[0] or 1
        if longest == 1:
            break
        parent = F.floor(F.col("place") / fanout)
        runs = stored(
            nodes.where("size > 1")
            .groupBy("tree", parent.alias("place"), F.ceil(F.col("size") / fanout).alias("size"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run"))
            .withColumn("digest", F.unhex(F.sha2(F.array_join(F.transform("run.digest", _hex), ""), 256))),
            "manifest-level",
        )

        def beside(first: Column, length: Column) -> Column:
            return F.aggregate(F.slice("run.digest", first, length), F.lit(b""), lambda a, b: F.concat(a, b))

        members = runs.select("tree", F.col("place").alias("up"), "run", F.posexplode("run").alias("i", "node"))
        steps.append(
            members.select(
                "tree", F.lit(level).alias("level"), F.col("node.place").alias("place"),
                F.array(F.struct(
                    beside(F.lit(1), F.col("i")).alias("left"), beside(F.col("i") + 2, F.size("run")).alias("right")
                )).cast(STEPS).alias("proof"),
                F.struct("tree", F.lit(level + 1).alias("level"), F.col("up").alias("place")).alias("pointer"),
            )
        )
        nodes = runs.drop("run")
        level += 1
    return _union(tops), _union(steps)


def _union(parts: list[DataFrame]) -> DataFrame | None:
    whole = parts[0] if parts else None
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def _node(tree: str, level: Column, place: str) -> Column:
    return F.struct(F.col(tree).alias("tree"), level.alias("level"), F.col(place).alias("place"))


def _jumped(steps: DataFrame, root: Column) -> DataFrame:
    """Proofs to the root for all nodes (``node``, ``proof``, ``pointer``)."""
    while True:
        steps = stored(steps, "manifest-proofs")
        waiting = steps.where(F.col("pointer") != root)
        if waiting.isEmpty():
            return steps
        further = steps.select(F.col("node").alias("pointer"), F.col("proof").alias("more"), F.col("pointer").alias("next"))
        joined = waiting.join(further, "pointer").select("node", F.concat("proof", "more").alias("proof"), F.col("next").alias("pointer"))
        steps = steps.where(F.col("pointer") == root).select("node", "proof", "pointer").union(joined)


def merkle_manifest(records: DataFrame, group: str, order: str, fanout: int = 3) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to records with a ``leaf`` digest.

    ``group`` and ``order`` name columns: each value of ``group`` (null too)
    has its own tree over its records in ascending ``order``, ties by digest.
    All other columns are kept, so they must not bear the three new names.
    ``proof`` lists, from the leaf up, the digests left and right of the
    path on each level, joined as bytes; ``folded`` computes the root from it.

    Equal records are leaves of their own.  A group of one record has its
    leaf as subroot, and a single group its subroot as root.  An empty table
    gives an empty result.
    """
    numbered = stored(number_rows(records, [group, order, "leaf"], "_number"), "manifest-leaves")
    groups = stored(
        number_rows(
            numbered.groupBy(group).agg(F.min("_number").alias("_tree"), F.count("*").alias("_size")), ["_tree"], "_rank"
        ),
        "manifest-groups",
    )
    count = groups.count()
    named = groups.withColumnRenamed(group, "_group")
    placed = stored(
        numbered.join(named, F.col(group).eqNullSafe(F.col("_group"))).drop("_group").withColumn("_place", F.col("_number") - F.col("_tree")),
        "manifest-places",
    )
    leaves = placed.select(F.col("_tree").alias("tree"), F.col("_place").alias("place"), F.col("_size").alias("size"), F.unhex("leaf").alias("digest"))
    subroots, lower = _hash_levels(leaves, fanout)
    subroots = stored(
        subroots.join(groups.select(F.col("_tree").alias("tree"), F.col("_rank").alias("rank")), "tree"), "manifest-subroots"
    )
    top, upper = _hash_levels(
        subroots.select(F.lit(TOP_TREE).cast("long").alias("tree"), (F.col("rank") - 1).alias("place"), F.lit(count).cast("long").alias("size"), "digest"),
        fanout,
    )
    found = top.first()
    root_level, root = (found["level"], found["digest"].hex()) if found else (0, "")
    root_node = F.struct(F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(root_level).alias("level"), F.lit(0).cast("long").alias("place"))

    # A group's highest node is a leaf of the tree above.
    ends = subroots.select(F.col("tree").alias("_tree"), F.col("level").alias("_height"), (F.col("rank") - 1).alias("_above"), _hex(F.col("digest")).alias("subroot"))
    parts = []
    if lower is not None:
        at_end = F.col("pointer.level") == F.col("_height")
        above = F.struct(F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("_above").alias("place"))
        parts.append(
            lower.join(ends, lower["tree"] == ends["_tree"]).select(
                _node("tree", F.col("level"), "place").alias("node"), "proof", F.when(at_end, above).otherwise(F.col("pointer")).alias("pointer")
            )
        )
    if upper is not None:
        parts.append(upper.select(_node("tree", F.col("level"), "place").alias("node"), "proof", "pointer"))
    out = placed.join(ends, "_tree").withColumn("root", F.lit(root))
    kept = [*records.columns, "subroot", "root"]
    if not parts:
        return out.select(*kept, F.array().cast(STEPS).alias("proof"))
    steps = _union(parts)
    is_leaf = (F.col("node.level") == 0) & (F.col("node.tree") != TOP_TREE)
    first = stored(steps.where(is_leaf), "manifest-first-steps")
    inner = _jumped(steps.where(~is_leaf), root_node)
    own = first.select(F.col("node.tree").alias("_tree"), F.col("node.place").alias("_place"), F.col("proof").alias("_step"), F.col("pointer").alias("_parent"))
    rest = inner.select(F.col("node").alias("_parent"), F.col("proof").alias("_rest"))
    return (
        # The only record of a group is itself a leaf of the tree above.
        out.join(own, ["_tree", "_place"], "left")
        .withColumn("_parent", F.coalesce("_parent", F.struct(F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("_above").alias("place"))))
        .join(rest, "_parent", "left")
        .select(*kept, F.concat(*[F.coalesce(c, F.array().cast(STEPS)) for c in ("_step", "_rest")]).alias("proof"))
    )
