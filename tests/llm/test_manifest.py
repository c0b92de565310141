"""The manifest equals one computed record by record, and proofs notice every change."""

import hashlib

import pytest
from pyspark.sql import functions as F

from crashflow.llm.manifest import folded, merkle_manifest, proof_digest, record_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(values):
    texts = [None if v is None else str(v) for v in values]
    return sha("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree(nodes, fanout):
    """Root of (name, digest) nodes and the siblings of every name, from the bottom up."""
    paths = {name: [] for name, _ in nodes}
    level = [({name}, d) for name, d in nodes]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), fanout):
            run = level[i : i + fanout]
            for names, _ in run:
                for name in names:
                    paths[name] += [d for other, d in run if other is not names]
            above.append((set().union(*[names for names, _ in run]), sha("".join(d for _, d in run))))
        level = above
    return level[0][1], paths


def expected(rows, fanout):
    groups = {}
    for i, (key, group, text) in enumerate(rows):
        groups.setdefault(group, []).append((key is not None, key or 0, digest((key, group, text)), i))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    lower = {g: tree([(i, d) for _, _, d, i in sorted(groups[g])], fanout) for g in order}
    root, upper = tree([(g, lower[g][0]) for g in order], fanout)
    return sorted(
        (d, lower[g][0], root, sha("".join(lower[g][1][i] + upper[g]))) for g in order for _, _, d, i in groups[g]
    )


CASES = {
    "many": [(i * 7 % 101, "ab"[i % 5 == 0], f"line {i}\nnext é") for i in range(101)] + [(200 + i, f"s{i}", None) for i in range(5)],
    "odd": [(None, None, None), (1, None, ""), (1, None, ""), (1, "", "x"), (2, "é", "y" * 10_000), (3, "z", "\n"), (2, "z", "-")],
    "one": [(5, "a", "text")],
    "one group": [(i, "a", "t") for i in range(10)],
}


@pytest.mark.parametrize("fanout", [2, 3])
@pytest.mark.parametrize("case", CASES)
def test_equals_brute_force(spark, case, fanout):
    rows = CASES[case]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    leaves = docs.withColumn("leaf", record_digest(*[F.col(c) for c in docs.columns]))
    changed = record_digest(F.col("doc_id"), F.col("source"), F.concat(F.coalesce("text", F.lit("")), F.lit("!")))
    proven = merkle_manifest(leaves, "source", "doc_id", fanout)
    got = proven.select(
        "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("p"),
        folded(F.col("leaf"), F.col("proof")).alias("same"), folded(changed, F.col("proof")).alias("other"),
    ).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["p"]) for r in got) == expected(rows, fanout)
    assert all(r["same"] == r["root"] != r["other"] for r in got)


def test_no_records(spark):
    leaves = spark.createDataFrame([], "doc_id long, source string, leaf string, tree long, place int")
    assert merkle_manifest(leaves, "source", "doc_id").count() == 0
