"""Reading the incident tables from a data folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_ROWS = "incident_csv_rows"
MESSAGES = "incident_messages"
DOCS = "incident_docs"
SEARCH_REQUESTS = "search_requests"
DOCUMENTS = "documents"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))

