"""The manifest against a plain tree built level by level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from incidentflow.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The last node over ``leaves``, and for each its siblings before and after it, level by level."""
    paths, nodes, under = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        parents, above = [], []
        for start in range(0, len(nodes), merkle.ARITY):
            run = nodes[start:start + merkle.ARITY]
            for k in range(len(run)):
                for leaf in under[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            parents.append(sha("".join(run)))
            above.append([i for group in under[start:start + merkle.ARITY] for i in group])
        nodes, under = parents, above
    return nodes[0] if nodes else None, paths


@pytest.mark.parametrize("leaves, height", [(1, 0), (1, 2), (5, 1), (8, 1), (9, 2), (64, 2), (65, 3), (449, 3), (512, 3)])
def test_places_in_the_log_follow_from_subtree_sizes(leaves, height):
    names = [sha(str(i)) for i in range(leaves)]
    log = merkle.completed(names, height)
    level = names
    for depth in range(height + 1):
        assert [log[merkle.place(depth, i, leaves, height)] for i in range(len(level))] == level
        level = [sha("".join(level[i:i + 8])) for i in range(0, len(level), 8)]


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(4)
    sizes = {None: 3, "": 1, "Z": 8, "en": merkle.BLOCK + 70, "é": 65, **{f"l{i}": 1 + i for i in range(9)}}
    rows = [(None if g == "Z" and i == 0 else i * 7, g, sha(f"{g}{i}"), None if rng.random() < 0.7 else sha("other"))
            for g, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in sorted((r for r in rows if r[1] == g), key=lambda r: -1 if r[0] is None else r[0])])
             for g in order}
    root, upper = plain_tree([trees[g][0] for g in order])
    expected = {sha(f"{g}{i}"): (trees[g][0], root, trees[g][1][i] + upper[order.index(g)])
                for g, n in sizes.items() for i in range(n)}
    got = merkle.manifest(spark.createDataFrame(rows, "id long, group string, digest string, claimed string").repartition(5))
    got = got.withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, [tuple(s) for s in r.path]) == expected[r.leaf]
        assert r.folded == root


def test_empty_tables_and_repeated_rows(spark):
    schema = "id long, group string, digest string, claimed string"
    assert merkle.manifest(spark.createDataFrame([], schema)).count() == 0
    got = merkle.manifest(spark.createDataFrame([(1, None, sha("a"), None)] * 2, schema)).collect()
    assert {(r.leaf, r.root) for r in got} == {(sha("a"), sha(sha("a") * 2))} and len(got) == 2


def test_encoding_tells_null_from_text_and_counts_bytes(spark):
    row = spark.range(1).select(merkle.row_digest(F.lit(12), F.lit(None), F.lit(""), F.lit("é-"))).first()
    assert row[0] == sha("2:12" + "-" + "0:" + "3:é-")
