"""Dashboard totals kept current from the topic stream, each incident counted in its newest version.

Every micro-batch looks up the incidents it touches in a keyed table of newest versions.  Those it
replaces are taken out of the groups they were in and put into their new ones, so a batch costs its
own size and one look-up, not a new count of everything.  The new totals are committed before the
new versions; a batch that is run again finds its totals there and does not change them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from incidentflow.functions.codec import decode_events
from incidentflow.functions.enrich import casualties_filled
from incidentflow.operators.keyed import newest_per_key, split_by_key
from incidentflow.sources.keyed_table import KeyedTable
from incidentflow.streaming.runner import every, start, writer_id

DIMENSIONS = ["iyear", "imonth", "country_txt", "region_txt", "attacktype1_txt"]
VERSION = ["sent_at", "partition", "offset"]
TOTALS_SCHEMA = "dimension string, value string, incidents long, casualties long"


def incidents_table(spark: SparkSession, path: str) -> KeyedTable:
    """The newest version of each incident, with the fields that the totals need."""
    return KeyedTable(spark, f"{path}/incidents", "eventid", VERSION)


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path}/totals", ["dimension", "value"], ["writer", "batch_id"])


def incident_versions(messages: DataFrame) -> DataFrame:
    decoded = decode_events(messages, [F.col("timestamp").alias("sent_at"), "partition", "offset"],
                            fields=["eventid", *DIMENSIONS, "nkill", "nwound"])
    kept, _ = split_by_key(decoded)
    return kept.select("eventid", *DIMENSIONS, casualties_filled().alias("casualties"), *VERSION)


def total_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """What replacing ``old`` versions by newer ones among ``new`` adds to each total; both have one row per incident."""
    columns = [*DIMENSIONS, "casualties"]
    was, now = F.struct(*(f"old.{c}" for c in columns)), F.struct(*(f"new.{c}" for c in columns))
    newer = F.col("old.eventid").isNull() | (F.struct(*(f"new.{c}" for c in VERSION)) > F.struct(*(f"old.{c}" for c in VERSION)))
    moves = (new.alias("new").join(old.alias("old"), F.col("new.eventid") == F.col("old.eventid"), "left").where(newer)
             .select(F.explode(F.array(F.struct(F.lit(1).alias("sign"), now.alias("row")),
                                       F.when(F.col("old.eventid").isNotNull(), F.struct(F.lit(-1).alias("sign"), was.alias("row"))))).alias("m"))
             .where("m is not null"))
    values = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(f"m.row.{d}").cast("string").alias("value")) for d in DIMENSIONS))
    return (moves.select("m.sign", "m.row.casualties", F.explode(values).alias("v")).where("v.value is not null")
            .groupBy("v.dimension", "v.value").agg(F.sum("sign").alias("incidents"),
                                                   F.sum(F.col("sign") * F.col("casualties")).alias("casualties")))


def update_totals(spark: SparkSession, path: str, writer: str, compact_every: int):
    incidents, totals = incidents_table(spark, path), totals_table(spark, path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = newest_per_key(incident_versions(batch), "eventid", VERSION)
        if totals.state()[1].get(writer, -1) < batch_id:
            changes = total_changes(new, incidents.read() if incidents.exists() else new.where("false"))
            if totals.exists():
                before = totals.read().select("dimension", "value", F.col("incidents").alias("n"), F.col("casualties").alias("c"))
                changes = changes.join(before, ["dimension", "value"], "left").select(
                    "dimension", "value", (F.col("incidents") + F.coalesce("n", F.lit(0))).alias("incidents"),
                    (F.col("casualties") + F.coalesce("c", F.lit(0))).alias("casualties"))
            totals.upsert_batch(changes.withColumns({"writer": F.lit(writer), "batch_id": F.lit(batch_id).cast("long")}), batch_id, writer)
        incidents.upsert_batch(new, batch_id, writer)
        if (batch_id + 1) % compact_every == 0:
            incidents.compact()
            totals.compact()

    return handle


def start_totals(messages: DataFrame, path: str, checkpoint: str | None = None, trigger: dict | None = None,
                 compact_every: int = 100) -> StreamingQuery:
    """Keep the totals below ``path`` current; every ``compact_every`` batches fold into snapshots.

    One stream at a time may write there.  It may start over with a new checkpoint: versions it has
    seen before change nothing.
    """
    spark = messages.sparkSession
    checkpoint = checkpoint or f"{path}/_checkpoint"
    writer = messages.writeStream.foreachBatch(update_totals(spark, path, writer_id(spark, checkpoint), compact_every))
    return start(writer, checkpoint, trigger or every("30 seconds"))


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """dimension, value, incidents and casualties of every value that some incident has now."""
    table = totals_table(spark, path)
    if not table.exists():
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return table.read().where("incidents > 0").select("dimension", "value", "incidents", "casualties")
