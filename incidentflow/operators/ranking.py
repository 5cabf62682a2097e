"""Numbering rows within groups over the whole cluster, whatever the size of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentflow.session import new_run_dir


def numbered(rows: DataFrame, keys: list[str], order: list[str | Column], name: str) -> DataFrame:
    """``rows`` with ``at``, their place by ``order`` within their group (from 0), and ``total``, its size.

    ``keys`` are not NULL; without any, all rows are one group.  Rows are sorted over the cluster
    and written; each partition numbers its own, and a small table of counts tells where its part
    of a group begins.
    """
    by = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in (*keys, *order)]
    path = new_run_dir(rows.sparkSession, name)
    # The upper bits of this number name the partition, the lower ones count its rows.
    rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_seen", F.monotonically_increasing_id()).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_seen", 33))
    counts = rows.groupBy(*keys, "_part").agg(F.min("_seen").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    starts = counts.select(
        *keys, "_part", (F.sum("n").over(group.orderBy("_part")) - F.col("n") - F.col("first")).alias("_shift"),
        F.sum("n").over(group).alias("total"))
    return rows.join(starts, [*keys, "_part"]).withColumn("at", F.col("_seen") + F.col("_shift")).drop("_seen", "_part", "_shift")
