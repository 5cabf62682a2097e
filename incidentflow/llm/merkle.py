"""A Merkle manifest of a dataset: one root that fixes every row, and a proof for each row.

Rows of a group (a language, say) are leaves by ascending identifier.  Every ``ARITY`` consecutive
nodes get a parent, the last of a level perhaps fewer, until one is left: the group's subroot.
Subroots, ordered by group, get parents in the same way, up to the root.

Builders work on aligned blocks of leaves, so each finishes whole subtrees on its own.  A builder
appends a node to its log as soon as the node's children are complete, which is postorder.  The
place of any node in the log then follows from the sizes of the subtrees before it, and proofs
take their siblings straight from the logs.  Blocks become the leaves of further blocks until one
is left, so no task sees more than ``ARITY ** HEIGHT`` nodes of a level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentflow.llm.frames import bounded_batches, grouped, written
from incidentflow.operators.ranking import numbered

ARITY, HEIGHT = 8, 4
BLOCK = ARITY ** HEIGHT
HEX = 64

GROUP = ["has_group", "group"]

def encoded(value: Column) -> Column:
    """``-`` for null, else the value's length in UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """SHA-256 in hex over the encoded values of a row."""
    return F.sha2(F.concat(*(encoded(v) for v in values)), 256)


# -- one block ------------------------------------------------------------------------------------

def digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def completed(leaves: list[str], height: int) -> list[str]:
    """All nodes of a subtree of ``height`` levels above its leaves, in the order they are completed."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def append(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and len(waiting[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        append(digest(children), level + 1)

    for leaf in leaves:
        append(leaf, 0)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def place(level: int, index: int, leaves: int, height: int) -> int:
    """Where the log has node ``index`` of ``level`` in a subtree over ``leaves`` leaves.

    Before a node stand the subtrees below it and below its elder siblings, and the parents that
    were complete before it began.
    """
    covered = min((index + 1) * ARITY ** level, leaves)
    below = sum(-(-covered // ARITY ** k) for k in range(level))
    return below + sum(index // ARITY ** k for k in range(height - level + 1))


def siblings(log: list[str], leaf: int, leaves: int, height: int) -> Iterator[dict[str, str]]:
    """Level by level, the nodes that share a parent with the leaf's ancestor: those before and after it."""
    width = leaves
    for level in range(height):
        at = leaf // ARITY ** level
        first = at - at % ARITY
        run = [log[place(level, i, leaves, height)] for i in range(first, min(first + ARITY, width))]
        yield {"before": "".join(run[:at - first]), "after": "".join(run[at - first + 1:])}
        width = -(-width // ARITY)


def height_of(total: int) -> int:
    """Levels above the nodes of a block, given how many nodes their level has in all blocks."""
    height = 0
    while ARITY ** height < total and height < HEIGHT:
        height += 1
    return height


# -- levels of blocks -----------------------------------------------------------------------------

def build_blocks(nodes: DataFrame, name: str) -> DataFrame:
    """The written logs of all blocks over ``nodes``, each with its last node as ``top``."""
    kinds = pa.schema([("has_group", pa.bool_()), ("group", pa.string()), ("block", pa.int64()), ("total", pa.int64()),
                       ("ids", pa.list_(pa.int64())), ("claimed", pa.list_(pa.string())), ("log", pa.string()),
                       ("top", pa.string())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, [*GROUP, "block"]):
            log = completed(rows["digest"].to_pylist(), height_of(rows["total"][0].as_py()))
            yield pa.RecordBatch.from_pylist([{
                **{c: rows[c][0].as_py() for c in (*GROUP, "block", "total")}, "ids": rows["id"].to_pylist(),
                "claimed": rows["claimed"].to_pylist(), "log": "".join(log), "top": log[-1]}], kinds)

    return written(nodes.withColumn("block", F.expr(f"at div {BLOCK}")).repartition(*GROUP, "block")
                   .sortWithinPartitions(*GROUP, "block", "at")
                   .select(*GROUP, "block", "total", "id", "claimed", "digest")
                   .mapInArrow(build, "has_group boolean, group string, block long, total long, ids array<long>, "
                                      "claimed array<string>, log string, top string"), name)


def build_tree(nodes: DataFrame, name: str) -> list[DataFrame]:
    """The blocks over ``nodes``, then the blocks over their last nodes, until every group has one."""
    levels = [build_blocks(nodes, name)]
    while not (more := levels[-1].where(f"total > {BLOCK}")).isEmpty():
        levels.append(build_blocks(more.select(
            *GROUP, F.col("block").alias("at"), F.expr(f"(total + {BLOCK - 1}) div {BLOCK}").alias("total"),
            F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("claimed"),
            F.col("top").alias("digest")), name))
    return levels


def subroots(levels: list[DataFrame]) -> DataFrame:
    """The last node of each group."""
    ended = [blocks.where(f"total <= {BLOCK}").select(*GROUP, F.col("top").alias("subroot")) for blocks in levels]
    return reduce(DataFrame.unionByName, ended)


def proofs(blocks: DataFrame) -> DataFrame:
    """One row for each leaf of ``blocks``, its path ending in what stands ``above`` its block."""
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    kinds = pa.schema([("has_group", pa.bool_()), ("group", pa.string()), ("at", pa.int64()), ("id", pa.int64()),
                       ("claimed", pa.string()), ("leaf", pa.string()), ("subroot", pa.string()),
                       ("path", pa.list_(step))])

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            leaves, height = len(block["ids"]), height_of(block["total"])
            log = [block["log"][i:i + HEX] for i in range(0, len(block["log"]), HEX)]
            same = {c: block[c] for c in (*GROUP, "subroot")}
            for start in range(0, leaves, 1024):
                yield pa.RecordBatch.from_pylist([{
                    **same, "at": block["block"] * BLOCK + i, "id": block["ids"][i], "claimed": block["claimed"][i],
                    "leaf": log[place(0, i, leaves, height)],
                    "path": [*siblings(log, i, leaves, height), *block["above"]],
                } for i in range(start, min(start + 1024, leaves))], kinds)

    return blocks.select(*GROUP, "block", "total", "ids", "claimed", "log", "subroot", "above").mapInArrow(
        prove, "has_group boolean, group string, at long, id long, claimed string, leaf string, subroot string, "
               "path array<struct<before: string, after: string>>")


def unfolded(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the lowest leaves, given (group, subroot, above): the path that leads on from each subroot."""
    known = None
    for blocks in reversed(levels):
        under = blocks.where(f"total <= {BLOCK}").join(above, GROUP)
        if known is not None:
            parents = written(known, "merkle_paths").select(
                *GROUP, F.col("at").alias("block"), "subroot", F.col("path").alias("above"))
            under = under.unionByName(blocks.where(f"total > {BLOCK}").join(parents, [*GROUP, "block"]))
        known = proofs(under)
    return known


def manifest(rows: DataFrame) -> DataFrame:
    """The tree over ``rows``: id, group, digest and claimed.

    ``digest`` is the leaf of a row as it was recorded, ``claimed`` the leaf of the copy to verify.
    Returns for each row id, leaf, claimed, subroot, root and path: the siblings before and after
    it on every level, up to the root.  Groups are ordered by UTF-8 bytes, null first.  Rows that
    repeat an id are leaves of their own, ordered by digest; rows without an id come first.
    """
    bounded_batches(rows.sparkSession)
    leaves = numbered(rows.select(F.col("group").isNotNull().alias("has_group"), F.coalesce("group", F.lit("")).alias("group"),
                                  "id", "digest", "claimed"), GROUP, ["id", "digest", "claimed"], "merkle_leaves")
    levels = build_tree(leaves, "merkle_log")
    tops = numbered(subroots(levels).select(
        F.lit(True).alias("has_group"), F.lit("").alias("group"), F.col("has_group").alias("sub_has"),
        F.col("group").alias("sub_group"), "subroot"), GROUP, ["sub_has", "sub_group"], "merkle_subroots")
    upper = build_tree(tops.select(*GROUP, "at", "total", F.lit(None).cast("long").alias("id"),
                                   F.lit(None).cast("string").alias("claimed"), F.col("subroot").alias("digest")), "merkle_top")
    last = subroots(upper).first()
    root = F.lit(last and last.subroot).cast("string")
    paths = unfolded(upper, subroots(upper).withColumn("above", F.expr(
        "cast(array() as array<struct<before: string, after: string>>)")))
    above = (tops.join(paths.select("at", F.col("path").alias("above")), "at")
             .select(F.col("sub_has").alias("has_group"), F.col("sub_group").alias("group"), "subroot", "above"))
    return unfolded(levels, above).select("id", "leaf", "claimed", "subroot", root.alias("root"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
