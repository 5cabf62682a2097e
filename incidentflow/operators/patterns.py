"""Patterns in time and space: campaigns of a group, surges in a country, and counts on map tiles.

Each first reduces the incidents to counts per calendar day, month or finest tile.  The windows then
see at most one row per day or month of a group, however many incidents it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentflow.functions.enrich import casualties_filled


def group_campaigns(docs: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Runs of each named group's incidents in which each follows the one before within ``max_gap_days``."""
    dated = docs.where(F.col("iyear").between(1, 9999)).withColumn(
        "day", F.expr("try_make_timestamp_ntz(iyear, imonth, iday, 0, 0, 0)").cast("date"))
    days = (dated.where(~F.col("gname").isin("", "Unknown") & F.col("day").isNotNull())
            .groupBy("gname", "day", "country_txt").agg(F.count(F.lit(1)).alias("incidents"), F.sum(casualties_filled()).alias("casualties")))
    starts = (days.select("gname", "day").distinct()
              .withColumn("before", F.lag("day").over(Window.partitionBy("gname").orderBy("day")))
              .withColumn("opens", (F.col("before").isNull() | (F.datediff("day", "before") > max_gap_days)).cast("long")))
    numbered = starts.select("gname", "day", F.sum("opens").over(Window.partitionBy("gname").orderBy("day")).alias("campaign"))
    return (days.join(numbered, ["gname", "day"]).groupBy("gname", "campaign").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.sum("incidents").alias("incidents"),
        F.sum("casualties").alias("casualties"), F.count_distinct("country_txt").alias("countries")))


def country_surge_months(docs: DataFrame, deviations: int = 3, months: int = 12) -> DataFrame:
    """Months with more incidents than the mean of the ``months`` before plus ``deviations`` standard deviations.

    Months without incidents count 0 from a country's first month to its last.
    """
    month = F.col("iyear") * 12 + F.col("imonth") - 1
    counts = (docs.where((F.col("country_txt") != "") & F.col("imonth").between(1, 12) & F.col("iyear").between(1, 9999))
              .groupBy("country_txt", month.alias("month")).agg(F.count(F.lit(1)).alias("incidents")))
    span = counts.groupBy("country_txt").agg(F.explode(F.sequence(F.min("month"), F.max("month"))).alias("month"))
    filled = span.join(counts, ["country_txt", "month"], "left").withColumn("incidents", F.coalesce("incidents", F.lit(0).cast("long")))
    before = Window.partitionBy("country_txt").orderBy("month").rowsBetween(-months, -1)
    n = F.col("incidents")
    series = filled.withColumns({"seen": F.count(n).over(before), "s": F.sum(n).over(before),
                                 "squares": F.sum((n * n).cast("decimal(38, 0)")).over(before)})
    # Both sides times the number of months and squared: whole numbers tell a month exactly at the limit.
    excess = (months * n - F.col("s")).cast("decimal(19, 0)")
    spread = months * F.col("squares") - F.col("s").cast("decimal(19, 0)") * F.col("s").cast("decimal(19, 0)")
    return (series.where((F.col("seen") == months) & (excess > 0) & (excess * excess > deviations ** 2 * spread)).select(
        "country_txt", F.expr("month div 12").cast("int").alias("iyear"), (F.col("month") % 12 + 1).cast("int").alias("imonth"),
        "incidents", (F.col("s") / months).alias("baseline_mean"), (F.sqrt(spread.cast("double")) / months).alias("baseline_sd")))


def map_tiles(docs: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Incidents and casualties per Web Mercator tile of every zoom level from 0 to ``max_zoom``.

    Incidents are counted on the finest tiles, whose counts make up those of the coarser ones.
    """
    lat, lon, side = F.col("location.lat"), F.col("location.lon"), 2 ** max_zoom
    north = F.radians(lat)

    def tile(share):
        # The poles have no finite place; they fall into the outermost tiles.
        return F.floor(F.least(F.greatest(side * share, F.lit(0.0)), F.lit(side - 1.0))).cast("int")

    finest = (docs.where(lat.between(-90, 90) & lon.between(-180, 180)).select(
        tile((lon + 180) / 360).alias("x"),
        F.when(lat >= 90, 0).when(lat <= -90, side - 1).otherwise(tile((1 - F.log(F.tan(north) + 1 / F.cos(north)) / F.pi()) / 2)).alias("y"),
        casualties_filled().alias("casualties"))
        .groupBy("x", "y").agg(F.count(F.lit(1)).alias("incidents"), F.sum("casualties").alias("casualties")))
    up = F.expr(f"cast(power(2, {max_zoom} - zoom) as int)")
    return (finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))).withColumn("up", up)
            .groupBy("zoom", F.expr("cast(x div up as int)").alias("x"), F.expr("cast(y div up as int)").alias("y"))
            .agg(F.sum("incidents").alias("incidents"), F.sum("casualties").alias("casualties")))
