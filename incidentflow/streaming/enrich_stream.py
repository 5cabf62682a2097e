"""Decode and enrich topic records as a stateless stream.

One output row per input record (replays and retries included): the ten decoded
fields, timestamp kept as text, the strict casualty total, the severity band and the
processing time, which Spark fixes once per micro-batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from incidentflow.functions.codec import decode_events
from incidentflow.functions.enrich import enrich
from incidentflow.schema import ENRICHED_COLUMNS
from incidentflow.streaming.runner import every, read_batches, start, write_attempt

CONSOLE_INTERVAL = "10 seconds"


def enriched_events(messages: DataFrame) -> DataFrame:
    decoded = decode_events(messages).drop("corrupt")
    return enrich(decoded).select(*ENRICHED_COLUMNS)


def print_rows(rows: Iterable[Row]) -> None:
    """Print each row as one line of JSON."""
    for row in rows:
        print(json.dumps(row.asDict(), default=str, ensure_ascii=False))


def start_console(messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print every row of each micro-batch as a line of JSON, every 10 s by default.

    The executors print their own rows, so no batch is gathered in one place.
    """
    writer = enriched_events(messages).writeStream.foreachBatch(lambda batch, _: batch.foreachPartition(print_rows))
    return start(writer, checkpoint, trigger or every(CONSOLE_INTERVAL))


def start_file_sink(messages: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append the enriched rows to a Parquet folder (exactly once via its sink log)."""
    writer = enriched_events(messages).writeStream.format("parquet").option("path", path) \
        .outputMode("append")
    return start(writer, checkpoint, trigger or every(CONSOLE_INTERVAL))


def start_console_capture(messages: DataFrame, path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch as ``start_console`` does and also keep all its rows.

    A replayed batch leaves the rows that ``read_capture`` returns unchanged.  What is printed
    is read from the kept rows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = write_attempt(batch, path, batch_id)
        batch.sparkSession.read.schema(batch.schema).parquet(kept).foreachPartition(print_rows)
    writer = enriched_events(messages).writeStream.foreachBatch(handle)
    return start(writer, checkpoint, trigger or every(CONSOLE_INTERVAL))


def read_capture(spark, path: str) -> DataFrame:
    return read_batches(spark, path).select(*ENRICHED_COLUMNS)
