"""Reports over the keyed incident index: totals, trends, rankings and shares.

Every grouping drops NULL keys and keeps "" and 0 as ordinary keys.  Rankings order
by the measure descending, then by the key ascending (code-point order), so a cut
at k rows is strict and repeatable.  Casualties are always recomputed from nkill and
nwound with NULL read as 0; a stored casualties column is never summed.  Only the
small aggregated results are ever ranked in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentflow.functions.enrich import (
    casualties_filled, casualties_strict, month_label, severity_band,
)
from incidentflow.operators.ranking import numbered

def rows_count():
    """count(*) as a column."""
    return F.count(F.lit(1))


def _ranked(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """The k groups with the largest measure, ties by key ascending, with rank."""
    order = [F.col(measure).desc(), F.col(key).asc()]
    return _ranked(df.orderBy(*order).limit(k), order)


def counts_by(docs: DataFrame, key: str, name: str = "incidents") -> DataFrame:
    return docs.where(F.col(key).isNotNull()).groupBy(key).agg(rows_count().alias(name))


# -- one-row summaries ----------------------------------------------------------------

def total_count(docs: DataFrame) -> DataFrame:
    return docs.agg(rows_count().alias("incidents"))


def is_empty(docs: DataFrame) -> DataFrame:
    """One row: empty is true exactly when there is no document.

    Reads at most one row of the input.
    """
    return docs.limit(1).agg((rows_count() == 0).alias("empty"))


def year_range(docs: DataFrame) -> DataFrame:
    return docs.agg(F.min("iyear").alias("min_year"), F.max("iyear").alias("max_year"))


def distinct_counts(docs: DataFrame) -> DataFrame:
    return docs.agg(
        F.count_distinct("country_txt").alias("countries"),
        F.count_distinct("region_txt").alias("regions"),
        F.count_distinct("attacktype1_txt").alias("attack_types"))


def exploration_summary(docs: DataFrame) -> DataFrame:
    return docs.agg(
        rows_count().alias("incidents"),
        F.min("iyear").alias("min_year"), F.max("iyear").alias("max_year"),
        F.count_distinct("country_txt").alias("countries"),
        F.count_distinct("region_txt").alias("regions"),
        F.count_distinct("attacktype1_txt").alias("attack_types"))


# -- trends ------------------------------------------------------------------------------

def count_by_year(docs: DataFrame) -> DataFrame:
    return _ranked(counts_by(docs, "iyear"), [F.col("iyear").asc()])


def count_by_month(docs: DataFrame) -> DataFrame:
    return (counts_by(docs, "imonth")
            .select("imonth", month_label("imonth").alias("month_name"), "incidents")
            .orderBy("imonth"))


def _count_and_casualties(docs: DataFrame, keys: list[str]) -> DataFrame:
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (docs.where(present).groupBy(*keys)
            .agg(rows_count().alias("incidents"), F.sum(casualties_filled()).alias("casualties")))


def count_by_year_month(docs: DataFrame) -> DataFrame:
    return _count_and_casualties(docs, ["iyear", "imonth"])


def region_year_trend(docs: DataFrame) -> DataFrame:
    return _count_and_casualties(docs, ["region_txt", "iyear"])


def region_attack_matrix(docs: DataFrame) -> DataFrame:
    return _count_and_casualties(docs, ["region_txt", "attacktype1_txt"])


# -- casualty sums -------------------------------------------------------------------------

def casualties_by_region(docs: DataFrame) -> DataFrame:
    totals = (docs.where(F.col("region_txt").isNotNull()).groupBy("region_txt")
              .agg(F.sum(casualties_filled()).alias("total")))
    return _ranked(totals, [F.col("total").desc(), F.col("region_txt").asc()])


def casualties_by_country(docs: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    sums = (docs.where(F.col("country_txt").isNotNull()).groupBy("country_txt")
            .agg(rows_count().alias("incidents"),
                 F.sum(F.coalesce(F.col("nkill").cast("long"), zero)).alias("killed"),
                 F.sum(F.coalesce(F.col("nwound").cast("long"), zero)).alias("wounded"))
            .withColumn("casualties", F.col("killed") + F.col("wounded")))
    return _ranked(sums, [F.col("casualties").desc(), F.col("country_txt").asc()])


def deadliest_attack_types(docs: DataFrame, k: int = 5) -> DataFrame:
    totals = (docs.where(F.col("attacktype1_txt").isNotNull()).groupBy("attacktype1_txt")
              .agg(F.sum(casualties_filled()).alias("total")))
    return top_k(totals, "attacktype1_txt", "total", k)


def deadliest_incidents(docs: DataFrame, k: int = 10) -> DataFrame:
    rows = docs.select("eventid", "country_txt", "iyear", "attacktype1_txt",
                       casualties_filled().alias("casualties"))
    return top_k(rows, "eventid", "casualties", k)


def casualty_quantiles(docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of casualties per region.

    ``accuracy`` bounds the rank error at about incidents / accuracy; the sketch
    merges map-side, so a large region is never collected in one task.
    """
    q = F.percentile_approx(casualties_filled(), [0.5, 0.9, 0.99], accuracy)
    return (docs.where(F.col("region_txt").isNotNull()).groupBy("region_txt")
            .agg(rows_count().alias("incidents"), q.alias("_q"))
            .select("region_txt", "incidents",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# -- severity ------------------------------------------------------------------------------------

def incident_casualties(docs: DataFrame) -> DataFrame:
    strict = casualties_strict()
    return docs.select("eventid", strict.alias("casualties_strict"),
                       casualties_filled().alias("casualties_filled"),
                       severity_band(strict).alias("severity_level"))


def severity_distribution(docs: DataFrame) -> DataFrame:
    return (docs.select(severity_band(casualties_strict()).alias("severity_level"))
            .groupBy("severity_level").agg(rows_count().alias("incidents")))


def severity_by_region(docs: DataFrame) -> DataFrame:
    return (docs.where(F.col("region_txt").isNotNull())
            .select("region_txt", severity_band(casualties_strict()).alias("severity_level"))
            .groupBy("region_txt", "severity_level").agg(rows_count().alias("incidents")))


# -- rankings and shares ------------------------------------------------------------------------

def top_countries(docs: DataFrame, k: int = 10) -> DataFrame:
    return top_k(counts_by(docs, "country_txt"), "country_txt", "incidents", k)


def top_attack_types(docs: DataFrame, k: int = 8) -> DataFrame:
    return top_k(counts_by(docs, "attacktype1_txt"), "attacktype1_txt", "incidents", k)


def top_groups(docs: DataFrame, k: int = 20) -> DataFrame:
    return top_k(counts_by(docs, "gname"), "gname", "incidents", k)


def attack_type_share(docs: DataFrame, k: int = 8) -> DataFrame:
    """The top-k attack types, each as a percentage of the kept rows' incidents."""
    top = top_attack_types(docs, k)
    kept_total = F.sum("incidents").over(Window.partitionBy())
    pct = F.round(F.lit(100.0) * F.col("incidents") / kept_total, 1)
    return top.select("attacktype1_txt", "incidents", pct.alias("pct"), "rank")


def country_share(docs: DataFrame) -> DataFrame:
    counts = counts_by(docs, "country_txt")
    pct = F.lit(100.0) * F.col("incidents") / F.sum("incidents").over(Window.partitionBy())
    return _ranked(counts.withColumn("pct", pct),
                   [F.col("incidents").desc(), F.col("country_txt").asc()])


def top_cities_per_country(docs: DataFrame, k: int = 3) -> DataFrame:
    """Per country, the k cities with the most incidents.

    Pairs are counted first, so the per-country ranking sees one row per city.
    """
    pairs = (docs.where(F.col("country_txt").isNotNull() & F.col("city").isNotNull())
             .groupBy("country_txt", "city").agg(rows_count().alias("incidents")))
    w = Window.partitionBy("country_txt").orderBy(F.col("incidents").desc(), F.col("city").asc())
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def terms_buckets(docs: DataFrame, key: str, size: int) -> DataFrame:
    """A terms aggregation: the ``size`` largest buckets, rank, and the remainder count."""
    counts = (counts_by(docs, key, "doc_count")
              .withColumn("_all", F.sum("doc_count").over(Window.partitionBy())))
    kept = top_k(counts, key, "doc_count", size)
    kept_sum = F.sum("doc_count").over(Window.partitionBy())
    return (kept.withColumn("other_doc_count", F.col("_all") - kept_sum)
            .select(key, "doc_count", "rank", "other_doc_count"))


def terms_by_year(docs: DataFrame, size: int = 50) -> DataFrame:
    return terms_buckets(docs, "iyear", size)


def terms_by_country(docs: DataFrame, size: int = 10) -> DataFrame:
    return terms_buckets(docs, "country_txt", size)


def attack_outcome_rates(docs: DataFrame) -> DataFrame:
    def rate(flag: str) -> Column:
        known = F.count(F.col(flag))
        return F.when(known > 0, F.count_if(F.col(flag)) / known)
    return (docs.where(F.col("attacktype1_txt").isNotNull()).groupBy("attacktype1_txt")
            .agg(rows_count().alias("incidents"), rate("success").alias("success_rate"),
                 rate("suicide").alias("suicide_rate")))


# -- profiling -------------------------------------------------------------------------------------

def null_profile(docs: DataFrame) -> DataFrame:
    """Per column: documents holding NULL, documents holding "", and all documents.

    One pass computes every column's counts; the one-row result is then unpivoted.
    """
    aggs = [rows_count().alias("_docs")]
    for f in docs.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        blank = (F.count_if(F.col(f.name) == "") if f.dataType.typeName() == "string"
                 else F.lit(0).cast("long"))
        aggs.append(blank.alias(f"b_{f.name}"))
    wide = docs.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("field"), F.col(f"n_{f.name}").alias("nulls"),
                 F.col(f"b_{f.name}").alias("blanks"))
        for f in docs.schema.fields])
    return (wide.select(F.explode(entries).alias("e"), "_docs")
            .select("e.field", "e.nulls", "e.blanks", F.col("_docs").alias("docs")))


def ingest_daily_volume(docs: DataFrame) -> DataFrame:
    from incidentflow.functions.timestamps import utc_date
    return (docs.select(utc_date("processed_timestamp").alias("day"))
            .where(F.col("day").isNotNull())
            .groupBy("day").agg(rows_count().alias("documents")))


# -- further breakdowns ----------------------------------------------------------------------------

def casualties_by_group(docs: DataFrame) -> DataFrame:
    """Killed, wounded and casualties per perpetrator group, most casualties first.

    ``Unknown`` and "" are ordinary groups; NULL names are dropped.
    """
    zero = F.lit(0).cast("long")
    sums = (docs.where(F.col("gname").isNotNull()).groupBy("gname")
            .agg(rows_count().alias("incidents"),
                 F.sum(F.coalesce(F.col("nkill").cast("long"), zero)).alias("killed"),
                 F.sum(F.coalesce(F.col("nwound").cast("long"), zero)).alias("wounded"))
            .withColumn("casualties", F.col("killed") + F.col("wounded")))
    ranked = numbered(sums, [], [F.col("casualties").desc(), F.col("gname").asc()], "casualties_by_group")
    return ranked.withColumn("rank", (F.col("at") + 1).cast("int")).drop("at", "total").orderBy("rank")


def suicide_share_by_year(docs: DataFrame) -> DataFrame:
    """Per year: incidents, incidents with a known suicide flag, suicide attacks, and
    their share of the known ones (NULL when none is known)."""
    known = F.count(F.col("suicide"))
    return (docs.where(F.col("iyear").isNotNull()).groupBy("iyear")
            .agg(rows_count().alias("incidents"), known.alias("known"),
                 F.count_if(F.col("suicide")).alias("suicide_attacks"))
            .withColumn("share", F.when(F.col("known") > 0,
                                        F.col("suicide_attacks") / F.col("known"))))


def weapon_attack_matrix(docs: DataFrame) -> DataFrame:
    """Incidents and casualties for every (weapon type, attack type) pair that occurs."""
    return _count_and_casualties(docs, ["weaptype1_txt", "attacktype1_txt"])
