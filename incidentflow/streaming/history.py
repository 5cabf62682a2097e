"""Every version of every incident that the topic stream applied, and the micro-batch that read it.

Each micro-batch writes its versions beside its upsert of the keyed table.  Batches are numbered
through all streams that ever wrote to the table, so a stream that starts over repeats no number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from incidentflow.functions.codec import decode_events
from incidentflow.operators.keyed import split_by_key
from incidentflow.operators.ranking import numbered
from incidentflow.schema import EVENT_SCHEMA
from incidentflow.sources.keyed_table import KeyedTable
from incidentflow.streaming.runner import every, read_batches, remembered, start, write_attempt

FIELDS = ["iyear", "imonth", "iday", "country_txt", "region_txt", "attacktype1_txt", "nkill", "nwound"]
PLACE = ["record_timestamp", "partition", "offset"]
HISTORY_SCHEMA = ("eventid string, version long, record_timestamp timestamp, partition int, offset long, "
                  + ", ".join(f"{f} {EVENT_SCHEMA[f].dataType.simpleString()}" for f in FIELDS) + ", is_current boolean, batch_id long")


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """The newest version of each incident."""
    return KeyedTable(spark, f"{path}/table", "eventid", PLACE)


def versions(messages: DataFrame) -> DataFrame:
    decoded = decode_events(messages, [F.col("timestamp").alias("record_timestamp"), "partition", "offset"], fields=["eventid", *FIELDS])
    return split_by_key(decoded)[0].select("eventid", *PLACE, *FIELDS)


def start_history(messages: DataFrame, path: str, checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    spark, checkpoint = messages.sparkSession, checkpoint or f"{path}/_checkpoint"
    table = history_table(spark, path)
    first = int(remembered(spark, f"{checkpoint}/first_batch", lambda: str(max(table.state()[1].values(), default=-1) + 1)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = write_attempt(versions(batch), f"{path}/versions", first + batch_id)
        table.upsert_batch(spark.read.parquet(kept), first + batch_id)

    return start(messages.writeStream.foreachBatch(handle), checkpoint, trigger or every("30 seconds"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions, numbered within their incident by record time; a replayed record counts once, in its first batch."""
    rows = read_batches(spark, f"{path}/versions")
    once = (rows.groupBy("partition", "offset")
            .agg(F.min_by(F.struct("eventid", "record_timestamp", *FIELDS, "batch_id"), "batch_id").alias("v"))
            .select("v.*", "partition", "offset"))
    placed = numbered(once, ["eventid"], PLACE, "incident_history")
    return placed.select("eventid", (F.col("at") + 1).alias("version"), *PLACE, *FIELDS,
                         (F.col("at") + 1 == F.col("total")).alias("is_current"), "batch_id")
