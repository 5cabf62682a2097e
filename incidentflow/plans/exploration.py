"""The exploration report: every figure of the index overview from one scan.

A single grouping-sets aggregate counts documents and sums casualties per year,
month, country, region and attack type, plus the grand total, in one pass with
map-side combining.  All figures are then derived from that small result, so the
index is read once however many figures are drawn.  The report is long-format:
one row per (figure, key) with a value and, for rankings, a rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentflow.functions.enrich import casualties_filled, month_label
from incidentflow.session import materialize

KEYS = ["iyear", "imonth", "country_txt", "region_txt", "attacktype1_txt"]


def grouped_totals(docs: DataFrame) -> DataFrame:
    """Per grouping key (and the grand total): dimension, key text, count, casualties."""
    base = docs.select(*[F.col(k) for k in KEYS], casualties_filled().alias("cas"))
    agg = (base.groupingSets([[k] for k in KEYS] + [[]], *KEYS)
           .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"),
                F.sum("cas").alias("cas")))
    n = len(KEYS)
    dim = F.lit("total")
    key = F.lit(None).cast("string")
    for i, k in enumerate(KEYS):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dim = F.when(F.col("gid") == gid, F.lit(k)).otherwise(dim)
        key = F.when(F.col("gid") == gid, F.col(k).cast("string")).otherwise(key)
    rows = agg.select(dim.alias("dim"), key.alias("key"), "n", F.col("cas").alias("cas"),
                      *[F.col(k) for k in ("iyear", "imonth")])
    # N7: a NULL key is not a group; the grand total has no key by design.
    return rows.where((F.col("dim") == "total") | F.col("key").isNotNull())


def _figure(df: DataFrame, name: str, key, value, rank=None) -> DataFrame:
    return df.select(F.lit(name).alias("figure"), key.cast("string").alias("key"),
                     value.cast("double").alias("value"),
                     (rank if rank is not None else F.lit(None)).cast("int").alias("rank"))


def _ranked(df: DataFrame, measure: str, k: int | None) -> DataFrame:
    order = [F.col(measure).desc(), F.col("key").asc()]
    ranked = df.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked if k is None else ranked.where(F.col("_rank") <= k)


def exploration_report(docs: DataFrame, top_countries: int = 10, top_attack_types: int = 8,
                       deadliest_types: int = 5) -> DataFrame:
    """All figures in long format.  The grouped totals, one row per distinct key value,
    are checkpointed once; without that, each figure's filter would be pushed below
    the aggregate and every figure would rescan the index."""
    g = materialize(grouped_totals(docs))
    by = {d: g.where(F.col("dim") == d) for d in ["total", *KEYS]}
    years = by["iyear"]
    figures = [
        _figure(by["total"].agg(F.coalesce(F.max("n"), F.lit(0)).alias("n")), "total_count", F.lit(None), F.col("n")),
        _figure(years.agg(F.min("iyear").alias("v")), "min_year", F.lit(None), F.col("v")),
        _figure(years.agg(F.max("iyear").alias("v")), "max_year", F.lit(None), F.col("v")),
        _figure(by["country_txt"].agg(F.count(F.lit(1)).alias("v")), "distinct_countries",
                F.lit(None), F.col("v")),
        _figure(by["region_txt"].agg(F.count(F.lit(1)).alias("v")), "distinct_regions",
                F.lit(None), F.col("v")),
        _figure(by["attacktype1_txt"].agg(F.count(F.lit(1)).alias("v")), "distinct_attack_types",
                F.lit(None), F.col("v")),
        _figure(years, "count_by_year", F.col("key"), F.col("n"),
                F.row_number().over(Window.orderBy("iyear"))),
        _figure(by["imonth"], "count_by_month", month_label("imonth"), F.col("n"), F.col("imonth")),
    ]
    countries = _ranked(by["country_txt"], "n", top_countries)
    figures.append(_figure(countries, "top_countries", F.col("key"), F.col("n"), F.col("_rank")))
    types = _ranked(by["attacktype1_txt"], "n", top_attack_types)
    figures.append(_figure(types, "top_attack_types", F.col("key"), F.col("n"), F.col("_rank")))
    share = F.round(F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy()), 1)
    figures.append(_figure(types, "attack_type_share_pct", F.col("key"), share, F.col("_rank")))
    regions = _ranked(by["region_txt"], "cas", None)
    figures.append(_figure(regions, "casualties_by_region", F.col("key"), F.col("cas"),
                           F.col("_rank")))
    deadly = _ranked(by["attacktype1_txt"], "cas", deadliest_types)
    figures.append(_figure(deadly, "deadliest_attack_types", F.col("key"), F.col("cas"),
                           F.col("_rank")))
    out = figures[0]
    for f in figures[1:]:
        out = out.unionByName(f)
    return out
