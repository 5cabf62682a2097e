"""Approximate jobs against exact brute-force answers, and jobs without fixed values."""

import math

from pyspark.sql import functions as F

from incidentflow import jobs
from incidentflow.functions.enrich import casualties_filled
from incidentflow.sources.topic import read_topic


def test_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    est = {r["region_txt"]: r for r in jobs.casualty_quantiles(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/incident_docs.parquet")
    values = (docs.where(F.col("region_txt").isNotNull())
              .groupBy("region_txt").agg(F.sort_array(F.collect_list(casualties_filled())).alias("v"))
              .collect())
    assert len(values) == len(est)
    for row in values:
        v, n = row["v"], len(row["v"])
        e = est[row["region_txt"]]
        assert e["incidents"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            # ranks (1-based) that the estimate's value occupies, ties spread
            first = v.index(e[col]) + 1
            last = n - v[::-1].index(e[col])
            gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert gap <= 0.01 * n, (row["region_txt"], col, e[col], target)


def test_backfill_keeps_newest_line(spark, data_root):
    folder = f"{data_root}/sf0.01"
    table = jobs.csv_backfill_keyed_table(spark, folder)
    rows = table.collect()
    assert len({r["eventid"] for r in rows}) == len(rows)
    assert all(r["eventid"] != "" for r in rows)
    assert len({r["processed_timestamp"] for r in rows}) == 1
    again = jobs.csv_backfill_keyed_table(spark, folder).drop("processed_timestamp").collect()
    assert sorted(map(tuple, again)) == sorted(tuple(r)[:-1] for r in rows)


def test_snapshot_equals_stream_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    snap = jobs.keyed_snapshot_compact(spark, folder).drop("processed_timestamp")
    streamed = jobs.stream_upsert_index(spark, folder).drop("processed_timestamp")
    assert sorted(map(tuple, snap.collect())) == sorted(map(tuple, streamed.collect()))


def test_merge_is_idempotent(spark, data_root, scratch):
    from incidentflow.plans.keyed_jobs import merge_into_index
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/incident_docs.parquet")
    msgs = read_topic(spark, f"{folder}/incident_messages.parquet")
    first = merge_into_index(spark, docs, msgs, f"{scratch}/m1").read()
    second = merge_into_index(spark, first, msgs, f"{scratch}/m2").read()
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    sources = {r["source"] for r in first.select("source").distinct().collect()}
    assert sources <= {"index", "topic"}
    assert first.select("eventid").distinct().count() == first.count()


def test_exploration_report_agrees_with_reports(spark, data_root):
    folder = f"{data_root}/sf0.01"
    report = {(r["figure"], r["key"]): r["value"] for r in jobs.exploration_report(spark, folder).collect()}
    assert report[("total_count", None)] == jobs.total_count(spark, folder).first()[0]
    for r in jobs.top_countries(spark, folder).collect():
        assert report[("top_countries", r["country_txt"])] == r["incidents"]
    for r in jobs.casualties_by_region(spark, folder).collect():
        assert report[("casualties_by_region", r["region_txt"])] == r["total"]
