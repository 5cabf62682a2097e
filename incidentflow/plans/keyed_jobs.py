"""Batch jobs that build or update the keyed incident table.

* backfill from CSV: clean, reject, enrich, newest line per eventid;
* compaction from the topic: a fresh snapshot of the newest record per eventid;
* merge of the topic into an existing index: replace or insert whole documents.

Each writes a complete snapshot and commits it atomically, so readers keep the
previous snapshot until the new one is whole, and a rerun yields the same rows.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentflow.functions.enrich import enrich
from incidentflow.functions.timestamps import parse_timestamp
from incidentflow.operators.cleaning import accepted, clean, rejected
from incidentflow.operators.keyed import newest_per_key, split_by_key
from incidentflow.plans.events import VERSION_COLUMNS, decode_with_version, keyed_rows
from incidentflow.schema import INDEX_FIELDS
from incidentflow.sources.keyed_table import KeyedTable

CSV_VERSION = ["src_modified", "src_file", "src_line"]
BACKFILL_COLUMNS = [
    "eventid", "iyear", "imonth", "iday", "country_txt", "region_txt", "attacktype1_txt",
    "nkill", "nwound", "casualties", "severity_level", "processed_timestamp",
]


def _run_instant(now: datetime | None):
    now = now or datetime.now(timezone.utc)
    return F.lit(now.astimezone(timezone.utc)).cast("timestamp")


def backfill_rows(lines: DataFrame, processed_at=None) -> tuple[DataFrame, DataFrame]:
    """(newest enriched row per eventid, quarantined lines with a reason)."""
    cleaned = clean(lines)
    good = accepted(cleaned)
    keyed, blank = split_by_key(good, "eventid")
    newest = newest_per_key(
        keyed.select("eventid", "iyear", "imonth", "iday", "country_txt", "region_txt",
                     "attacktype1_txt", "nkill", "nwound", *CSV_VERSION),
        "eventid", CSV_VERSION)
    rows = enrich(newest, processed_at).select(*BACKFILL_COLUMNS, *CSV_VERSION)
    quarantine = (rejected(cleaned)
                  .select("src_file", "src_line", F.col("raw_eventid").alias("eventid"),
                          F.concat(F.lit("bad_"), F.col("reject_field")).alias("reason"))
                  .unionByName(blank.select("src_file", "src_line", "raw_eventid", "reason")
                               .withColumnRenamed("raw_eventid", "eventid")))
    return rows, quarantine


def backfill_from_csv(spark: SparkSession, lines: DataFrame, table_path: str,
                      quarantine_path: str, now: datetime | None = None) -> KeyedTable:
    """Write the quarantine, a new folder, and a new committed snapshot of the keyed table.

    Each output reads only the columns it needs from the input, which costs less than
    keeping a copy of whole lines (summaries included) between the two writes.
    """
    rows, quarantine = backfill_rows(lines, _run_instant(now))
    quarantine.write.parquet(quarantine_path)
    table = KeyedTable(spark, table_path, "eventid", CSV_VERSION)
    table.write_snapshot(rows)
    return table


def _newest_topic_versions(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(newest decoded record per eventid, records without an eventid and why)."""
    kept, quarantined = split_by_key(decode_with_version(messages), "eventid")
    refused = quarantined.select(F.col("msg_partition").alias("partition"),
                                 F.col("msg_offset").alias("offset"), "reason")
    return newest_per_key(kept, "eventid", VERSION_COLUMNS), refused


def topic_snapshot_rows(messages: DataFrame, processed_at=None) -> tuple[DataFrame, DataFrame]:
    """(newest keyed row per eventid over all records, quarantined records)."""
    newest, refused = _newest_topic_versions(messages)
    return keyed_rows(newest, processed_at), refused


def compact_from_topic(spark: SparkSession, messages: DataFrame, table_path: str,
                       now: datetime | None = None) -> KeyedTable:
    """Write a fresh snapshot of the whole topic's newest rows and commit it; the
    records without an eventid go to a new folder in ``_quarantine/compaction`` of the table folder."""
    rows, refused = topic_snapshot_rows(messages, _run_instant(now))
    refused.write.parquet(f"{table_path}/_quarantine/compaction/run={uuid.uuid4().hex}")
    table = KeyedTable(spark, table_path, "eventid", VERSION_COLUMNS)
    table.write_snapshot(rows)
    return table


MERGED_COLUMNS = [n for n, _ in INDEX_FIELDS if n != "casualties"] + ["source"]


def merge_rows(docs: DataFrame, messages: DataFrame) -> DataFrame:
    """The index after merging the topic's newest version of every id.

    A newest record replaces its document when the record's envelope time is later
    than the document's processed_timestamp, and is inserted when the id is new; a
    written row holds the decoded fields and NULL elsewhere.  Rows keep
    processed_timestamp (the record time for written rows) so a second merge of the
    same records changes nothing.
    """
    newest, _ = _newest_topic_versions(messages)
    topic = newest.select(*[F.col(c).alias(f"t_{c}") for c in newest.columns])
    joined = docs.join(topic, docs["eventid"] == topic["t_eventid"], "full_outer")
    take = F.col("t_eventid").isNotNull() & (
        F.col("eventid").isNull() | (F.col("t_msg_timestamp") > F.col("processed_timestamp")))
    topic_fields = set(newest.columns)
    out = []
    for name, dtype in INDEX_FIELDS:
        if name == "casualties":
            continue
        doc_val = F.col(name)
        if name == "timestamp" and dict(docs.dtypes).get("timestamp") == "string":
            doc_val = parse_timestamp(doc_val)
        if name in topic_fields:
            t = F.col(f"t_{name}")
            top_val = parse_timestamp(t) if name == "timestamp" else t
        else:
            top_val = F.lit(None).cast(dtype)
        out.append(F.when(take, top_val).otherwise(doc_val).alias(name))
    kept_source = F.col("source") if "source" in docs.columns else F.lit("index")
    out.append(F.when(take, F.lit("topic")).otherwise(kept_source).alias("source"))
    out.append(F.when(take, F.col("t_msg_timestamp")).otherwise(F.col("processed_timestamp"))
               .alias("processed_timestamp"))
    return joined.select(*out)


def merge_into_index(spark: SparkSession, docs: DataFrame, messages: DataFrame,
                     table_path: str) -> KeyedTable:
    """Write the merged index as one new snapshot, committed in one step; the records
    without an eventid go to a new folder in ``_quarantine/merge`` of the table folder."""
    _newest_topic_versions(messages)[1].write.parquet(f"{table_path}/_quarantine/merge/run={uuid.uuid4().hex}")
    table = KeyedTable(spark, table_path, "eventid", ["processed_timestamp"])
    table.write_snapshot(merge_rows(docs, messages))
    return table
