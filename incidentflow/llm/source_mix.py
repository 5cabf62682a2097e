"""Mixing sources to target weights by fitting each source's budget with whole documents.

Every source has a budget of words.  Whole repeats of the source fill most of it.  What is
left is a subset-sum problem over document lengths, solved on the count of documents of each
length: a proportional part first, then a bounded knapsack for the last few thousand words.
The result says how many documents of each length to take, and a seeded hash says which.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentflow.llm.frames import written

#: Weights of the sources in order of their names; they repeat.
WEIGHTS = (5.0, 2.0, 1.0)
#: How often a document may be taken at most.
MOST_REPEATS = 3
#: Words that the knapsack fits exactly.
KNAPSACK = 4096


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   share: float = 1.0) -> dict[str | None, float]:
    """The words to take from each source.

    Sources in code point order, null last, share ``share`` of all words by weight.  A target
    stops at three times its source's size; the others share the excess by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > MOST_REPEATS * sizes[s]}
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: float(MOST_REPEATS * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``.

    Takes less where no choice fits exactly; the lengths are positive and different.
    """
    exact = counts * min(1.0, budget / max(1, int(lengths @ counts)))
    take = np.floor(exact).astype(np.int64)
    left = budget - int(lengths @ take)
    for i in np.argsort(take - exact, kind="stable"):
        if left > KNAPSACK and take[i] < counts[i] and lengths[i] <= left:
            take[i] += 1
            left -= int(lengths[i])
    for i in np.argsort(-lengths):
        if left > KNAPSACK:
            more = min(int(counts[i] - take[i]), left // int(lengths[i]))
            take[i] += more
            left -= more * int(lengths[i])
    if left > KNAPSACK:
        return take  # every document that fits is in
    # Bit w of ``sums`` says that w words can be made up from the items so far.
    items, sums = [], 1
    for i in np.flatnonzero((lengths <= left) & (take < counts)):
        free, part = min(int(counts[i] - take[i]), left // int(lengths[i])), 1
        while free:
            part = min(part, free)
            items.append((i, part, sums))
            sums |= sums << part * int(lengths[i]) & (1 << left + 1) - 1
            free, part = free - part, part * 2
    words = sums.bit_length() - 1
    for i, part, before in reversed(items):
        if not before >> words & 1:
            take[i] += part
            words -= part * int(lengths[i])
    return take


def _takes(targets: dict[str | None, float], sizes: dict[str | None, int]):
    def plan(key: tuple, lengths: pa.Table) -> pa.Table:
        size, target = sizes[key[0].as_py()], targets[key[0].as_py()]
        repeats = min(MOST_REPEATS, int(target // size)) if size else 0
        rest = round(target - repeats * size) if repeats < MOST_REPEATS else 0
        lengths = lengths.sort_by("size")  # the same choice whatever order the rows come in
        length = lengths["size"].to_numpy()
        take = np.zeros(len(length), np.int64)
        some = length > 0
        take[some] = fit_budget(length[some], lengths["documents"].to_numpy()[some], rest)
        return pa.table({"source": lengths["source"], "size": lengths["size"], "take": pa.array(take),
                         "repeats": pa.array(np.full(len(length), repeats, np.int64)),
                         "source_size": pa.array(np.full(len(length), size, np.int64)),
                         "target": pa.array(np.full(len(length), target, float))})

    return plan


def _with_takes(docs: DataFrame, columns: list, weights: tuple[float, ...], seed: int) -> DataFrame:
    """``columns`` of each document with size, source_size, target and times (it is taken)."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    chance = F.xxhash64(F.lit(seed), "doc_id")
    light = written(docs.select("source", words.alias("size"), chance.alias("chance")), "mix_sizes")
    lengths = light.groupBy("source", "size").agg(F.count("*").alias("documents"))
    # One row for each source.
    totals = {r.source: r.words for r in
              lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("words")).collect()}
    targets = source_targets(totals, weights)
    plan = written(lengths.groupBy("source").applyInArrow(
        _takes(targets, totals), "source string, size long, take long, repeats long, source_size long, target double"), "mix_plan")

    # The chance up to which documents of a length are taken.  It is found from counts of 4096
    # ranges of chances and a ranking of the one range where it lies.
    light = light.withColumn("range", F.shiftright("chance", 52))
    same = ["source", "size"]
    ranges = light.groupBy(*same, "range").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*same).orderBy("range"))
    ranges = ranges.withColumn("before", upto - F.col("n"))
    edge = (_join(ranges, plan, same).where("before < take and take <= before + n")
            .select(*same, "range", (F.col("take") - F.col("before")).alias("needed")))
    rank = F.row_number().over(Window.partitionBy(*same, "range").orderBy("chance"))
    limit = (_join(light, edge, [*same, "range"]).withColumn("rank", rank)
             .where("rank = needed").select(*same, F.col("chance").alias("limit")))
    # Written, so that Spark knows its size: if small, the texts need no shuffle to meet it.
    plan = written(_join(plan, limit, same, "left").drop("take"), "mix_limits")
    rows = _join(docs.select(*columns, "source", words.alias("size"), chance.alias("chance")), plan, same, "left")
    return rows.withColumn("times", F.col("repeats") + F.coalesce((F.col("chance") <= F.col("limit")).cast("int"), F.lit(0)))


def _join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """An equality join in which null matches null."""
    right = right.withColumnsRenamed({c: f"{c}_right" for c in on})
    match = [F.col(c).eqNullSafe(F.col(f"{c}_right")) for c in on]
    return left.join(right, match, how).drop(*(f"{c}_right" for c in on))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """How many words of each document a mix takes.

    ``docs`` needs doc_id, text and source.  Returns for each of its rows doc_id, size (words,
    0 for a null text), source_size, target (its source's) and taken (size times the repeats).
    Rows without a source form one.  The same rows and seed give the same mix.
    """
    return _with_takes(docs, ["doc_id"], weights, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def draw_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as ``mix_sources`` takes them."""
    taken = _with_takes(docs, [F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")], weights, seed)
    return (taken.where("times > 0").select("row", F.explode(F.expr("sequence(1L, times)")))
            .select("row.*"))
