"""Streams over a file-backed topic: equal to batch, however split, across restarts."""

from pyspark.sql import functions as F
from incidentflow.sources.topic import stream_topic, write_topic
from incidentflow.streaming import enrich_stream


def topic(spark, data_root, scratch, max_records=None, first_part=None):
    """Publish the messages; with ``first_part`` only those partitions, the rest later."""
    msgs = spark.read.parquet(f"{data_root}/sf0.001/incident_messages.parquet")
    part = msgs if first_part is None else msgs.where(F.col("partition").isin(first_part))
    write_topic(part, f"{scratch}/topic", max_records_per_file=max_records)
    return msgs


def publish_rest(msgs, scratch, first_part, max_records=None):
    write_topic(msgs.where(~F.col("partition").isin(first_part)), f"{scratch}/topic",
                max_records_per_file=max_records, mode="append")


def stream(spark, scratch, files_per_batch=None):
    return stream_topic(spark, f"{scratch}/topic", max_files_per_trigger=files_per_batch)


def test_missing_connector_has_clear_message(spark):
    import pytest
    from incidentflow.sources.topic import read_kafka_stream
    with pytest.raises(RuntimeError, match="--packages"):
        read_kafka_stream(spark, "localhost:9092", "incidents")


def test_console_prints_every_row(capsys):
    from pyspark.sql import Row
    enrich_stream.print_rows(Row(eventid=str(i), nkill=i) for i in range(50))
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 50 and lines[7] == '{"eventid": "7", "nkill": 7}'
