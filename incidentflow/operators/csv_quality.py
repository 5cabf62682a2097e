"""Data-quality checks over raw CSV lines: repeated ids and country label variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentflow.schema import CSV_DATA_COLUMNS


def duplicate_eventids(lines: DataFrame) -> DataFrame:
    """Ids on two or more lines: lines, distinct files, distinct contents (variants).

    Contents compare all data cells, NULL equal to NULL, by a SHA-256 digest.
    """
    # A SHA-256 digest of the cells stands in for them, so the shuffle carries 32
    # bytes per line instead of every cell; NULL and "" encode differently.
    cells = F.to_json(F.struct(*[F.col(c) for c in CSV_DATA_COLUMNS]), {"ignoreNullFields": "false"})
    return (lines.where(F.col("eventid").isNotNull() & (F.col("eventid") != ""))
            .select("eventid", "src_file", F.sha2(cells, 256).alias("content"))
            .groupBy("eventid")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("src_file").alias("files"),
                 F.count_distinct("content").alias("variants"))
            .where(F.col("lines") >= 2))


def country_label_variants(lines: DataFrame) -> DataFrame:
    """Raw country names whose trimmed, lower-cased form is shared by another raw name."""
    normal = F.lower(F.regexp_replace(F.col("country_txt"), r"(?U)\A\s+|\s+\z", ""))
    per_variant = (lines.where(F.col("country_txt").isNotNull())
                   .select(normal.alias("normal"), F.col("country_txt").alias("variant"))
                   .where(F.col("normal") != "")
                   .groupBy("normal", "variant").agg(F.count(F.lit(1)).alias("lines")))
    spread = Window.partitionBy("normal")
    return (per_variant.withColumn("_variants", F.count(F.lit(1)).over(spread))
            .where(F.col("_variants") >= 2).drop("_variants"))
