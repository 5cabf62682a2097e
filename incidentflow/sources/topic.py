"""The incident topic: batch and stream readers, writers, and Kafka options.

The tested form of the topic is a folder of Parquet files holding Spark's Kafka
envelope (partition, offset, timestamp, timestampType, topic, key, value).  The Kafka
helpers only build options for Spark's Kafka connector, which must be on the
classpath (``spark-sql-kafka-0-10``); they are not exercised by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentflow.schema import MESSAGE_SCHEMA

RECORD_KEY = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, path: str, file_name: str | None = None) -> DataFrame:
    """Batch read of a file-backed topic (a folder, or one file in it)."""
    reader = spark.read.schema(MESSAGE_SCHEMA)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(path)


def stream_topic(spark: SparkSession, path: str, file_name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a file-backed topic from its earliest record.

    Each file is read once; ``max_files_per_trigger`` caps the files per micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record: replayed copies share (topic, partition, offset)."""
    return messages.dropDuplicates(RECORD_KEY)


def write_topic(messages: DataFrame, path: str, max_records_per_file: int | None = None,
                mode: str = "errorifexists") -> None:
    """Publish envelope rows to a file-backed topic folder.

    ``max_records_per_file`` bounds every segment file, which lets a stream read at
    most that many records per file.
    """
    writer = messages.select(*[f.name for f in MESSAGE_SCHEMA.fields]).write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def kafka_source_options(servers: str, topic: str, starting: str = "earliest",
                         max_offsets_per_trigger: int | None = None,
                         starting_timestamp_ms: int | None = None,
                         min_partitions: int | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` on one topic.

    ``starting_timestamp_ms`` starts every partition at its first offset whose
    timestamp is at or after that instant.  ``min_partitions`` splits the offset
    ranges of a batch into at least that many tasks, so a topic with few partitions
    still spreads over the cluster.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting}
    if starting_timestamp_ms is not None:
        opts["startingTimestamp"] = str(starting_timestamp_ms)
        opts.pop("startingOffsets")
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


KAFKA_PACKAGE = "org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>"


def _require_connector(err: Exception, name: str, package: str) -> None:
    text = str(err)
    if "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text:
        raise RuntimeError(
            f"the {name} connector is not on the classpath; start Spark with "
            f"--packages {package}") from err


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """Subscribe to a Kafka topic as an unbounded table (needs the Kafka connector)."""
    try:
        return spark.readStream.format("kafka").options(
            **kafka_source_options(servers, topic, **kwargs)).load()
    except Exception as err:
        _require_connector(err, "Kafka", KAFKA_PACKAGE)
        raise


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish a ``value`` column (and ``key`` if present) to a Kafka topic."""
    cols = ["value"] + (["key"] if "key" in df.columns else [])
    try:
        (df.select(*cols).write.format("kafka")
           .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    except Exception as err:
        _require_connector(err, "Kafka", KAFKA_PACKAGE)
        raise

