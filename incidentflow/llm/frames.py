"""Helpers the operators share: written intermediate tables, sorted groups, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentflow.session import new_run_dir


#: Bytes of rows that a Python worker is sent at once; Spark's own limit counts rows only.
BATCH_BYTES = 1 << 23


def bounded_batches(spark: SparkSession) -> None:
    """Send Python workers a few megabytes at a time, however long the rows are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the cluster's shared work folder and read it back.

    The copy outlives lost executors, and every later use reads it instead of computing
    ``df`` again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models do not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def beside_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row for each ``key`` and its number of rows.

    Groups that hold a thousandth of all rows or more number at most a thousand.  They are
    sent to all tasks, so that their rows stay where they are; the others are shuffled.
    """
    large = F.col(size) * 1000 >= rows.count()
    hot = F.broadcast(groups.where(large))
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(groups.where(~large), key))


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a partition that is sorted by ``keys`` into one table for each key."""
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if pending is not None:
            table = pa.concat_tables([pending, table])
        table = table.combine_chunks()
        changed = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            column = table[key].chunk(0)
            changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield table.slice(start, end - start)
        pending = table.slice(bounds[-1])
    if pending is not None:
        yield pending


def fixed_width(column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """A binary column whose values all have one length, as a matrix with a row for each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data.reshape(len(column), -1).view(dtype)


class BitTable:
    """A set of long values as bits for their lowest digits: never misses one, may take others for one.

    It is at most 32 MB whatever the number of values, so tasks can be given it as a filter
    before an exact join.  With far more values than bits it filters less, and no result
    changes.
    """

    BITS = (1 << 20, 1 << 28)

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BitTable":
        """The non-null values of a column of ``df``."""
        values = df.select(F.col(column).alias("v")).where("v is not null")
        bits = min(cls.BITS[1], max(cls.BITS[0], 1 << (16 * values.count()).bit_length()))
        place = F.expr(f"(v ^ shiftrightunsigned(v, 32)) & {bits - 1}L")
        rows = (values.select(place.alias("p"))
                .groupBy(F.shiftright("p", 6).alias("at"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("word"))
                .toArrow())
        table = np.zeros(bits // 64, np.int64)
        table[rows["at"].to_numpy()] = rows["word"].to_numpy()
        return cls(table)

    def has(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Whether each value may be in the set."""
        v = np.asarray(values).astype(np.int64).view(np.uint64)
        bit = (v ^ (v >> np.uint64(32))) & np.uint64(len(self.table) * 64 - 1)
        word = self.table[(bit >> np.uint64(6)).astype(np.int64)].view(np.uint64)
        return (word >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    def column(self, values: Column) -> Column:
        """Whether each value of a column may be in the set; false for null."""
        @F.arrow_udf("boolean")
        def has(v: pa.Array) -> pa.Array:
            return pc.and_(pa.array(self.has(v.fill_null(0))), v.is_valid())

        return has(values)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not among ``ids``, with all their columns.

    ``ids`` is written.  Only rows that a filter takes for one of them are shuffled for the exact join.
    """
    may_go = BitTable.of(ids, "doc_id").column(F.col("doc_id"))
    checked = docs.where(may_go).join(ids, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
    return docs.where(~may_go).unionByName(checked)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray,
                       label: np.ndarray | None = None) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node reachable over the links ``a``-``b``.

    ``label`` continues from an earlier result of this function.
    """
    label = np.arange(n) if label is None else label
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return label
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while (label != (up := label[label])).any():
            label = up


def components(links: DataFrame, name: str) -> DataFrame:
    """Connected components of ``links`` (node long, parent long; parent below node).

    Returns (node, parent) with parent the smallest node of the component; the smallest
    nodes themselves have no row.  Every round gives each node its smallest parent,
    links its other parents to that one, and halves the way to the root.  No round
    gathers a node's links, and each is a written table, so lost executors cost one round.
    """
    links = written(links.select("node", "parent").distinct(), name)
    while True:
        # Written, so that Spark can split the join of a parent that most nodes share.
        best = written(links.groupBy("node").agg(F.min("parent").alias("best")), name)
        others = (links.join(best, "node").where("parent != best")
                  .select(F.col("parent").alias("node"), F.col("best").alias("parent"),
                          F.lit(True).alias("moved")))
        above = best.select(F.col("node").alias("best"), F.col("best").alias("above"))
        shorter = (best.join(above, "best", "left")
                   .select("node", F.coalesce("above", "best").alias("parent"),
                           F.col("above").isNotNull().alias("moved")))
        state = written(shorter.unionByName(others).groupBy("node", "parent")
                        .agg(F.max("moved").alias("moved")), name)
        links = state.select("node", "parent")
        if state.where("moved").isEmpty():
            return links
