"""Every exactly-defined job equals its DuckDB SQL, on clean and on odd tables."""

import pytest

from compare import diff, duckdb_with_tables, rows_of_duckdb, rows_of_spark
from incidentflow import jobs
from incidentflow.oracles import ORACLE_SQL

TABLES = ["incident_csv_rows", "incident_messages", "incident_docs", "search_requests", "documents"]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}

    def get(folder):
        if folder not in cons:
            cons[folder] = duckdb_with_tables(f"{data_root}/{folder}", TABLES)
        return cons[folder]
    return get


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_sql(spark, data_root, duck, folder, name):
    df = getattr(jobs, name)(spark, f"{data_root}/{folder}")
    cols, expected = rows_of_duckdb(duck(folder), ORACLE_SQL[name])
    assert df.columns == cols
    problem = diff(rows_of_spark(df), expected)
    assert problem is None, problem


ZONE_SENSITIVE = ["ingest_daily_volume", "parse_timestamp", "index_scan", "stream_hourly_ingest_counts",
                  "stream_start_position", "merge_topic_into_index", "eventid_versions", "late_records"]


def test_index_scan_types_follow_the_index_mapping(spark, data_root):
    from incidentflow.schema import INDEX_SCHEMA
    df = jobs.index_scan(spark, f"{data_root}/sf0.001")
    declared = {f.name: f.dataType for f in INDEX_SCHEMA.fields if f.name != "casualties"}
    got = {f.name: f.dataType for f in df.schema.fields if f.name != "processed_timestamp"}
    assert got == declared
