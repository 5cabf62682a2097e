"""Runnable jobs over a data folder holding the incident tables as Parquet.

Each job takes a session and the folder and returns a DataFrame.  Reports are lazy;
jobs that write (topic publishing, keyed tables, streams) do their writing under a
fresh folder below the session's work root and return what they wrote, read back.
The tables are ``incident_csv_rows`` (raw CSV lines), ``incident_messages`` (topic
records), ``incident_docs`` (the keyed index), ``search_requests`` and, for token
statistics, ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from incidentflow.functions import timestamps
from incidentflow.operators import cleaning, csv_quality, patterns, ranked_search, reports, search, topic_analysis
from incidentflow.plans import exploration, ingest, keyed_jobs, shared_index
from incidentflow.plans.events import KEYED_COLUMNS, decode_with_version, keyed_rows
from incidentflow.session import materialize, new_run_dir
from incidentflow.sources import csv_files
from incidentflow.sources.tables import (
    CSV_ROWS, DOCS, DOCUMENTS, MESSAGES, SEARCH_REQUESTS, read_table, table_path,
)
from incidentflow.sources.topic import read_topic, stream_topic, write_topic
from incidentflow.streaming import counts as stream_counts
from incidentflow.streaming import dashboard, enrich_stream, feed, history, late, upsert
from incidentflow.streaming.runner import AVAILABLE_NOW, run_available


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCS)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.input_lines(read_table(spark, data_dir, CSV_ROWS))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, MESSAGES))


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_topic(spark, data_dir, file_name=f"{MESSAGES}.parquet")


# -- reports over the keyed index ---------------------------------------------------------

def total_count(spark, data_dir):
    """Number of incidents in the keyed index."""
    return reports.total_count(_docs(spark, data_dir))


def is_empty(spark, data_dir):
    """Whether the index holds no document, so reports can be skipped; reads at most one row."""
    return reports.is_empty(read_table(spark, data_dir, DOCS))


def year_range(spark, data_dir):
    """Earliest and latest incident year; the unknown year 0 takes part."""
    return reports.year_range(_docs(spark, data_dir))


def distinct_counts(spark, data_dir):
    """Exact numbers of distinct countries, regions and attack types."""
    return reports.distinct_counts(_docs(spark, data_dir))


def exploration_summary(spark, data_dir):
    """One-row overview: incidents, year range and distinct countries, regions, attack types."""
    return reports.exploration_summary(_docs(spark, data_dir))


def count_by_year(spark, data_dir):
    """Incidents per year, by year ascending, with the position as rank."""
    return reports.count_by_year(_docs(spark, data_dir))


def count_by_month(spark, data_dir):
    """Incidents per month number over all years, named by value (0 and others are Unknown)."""
    return reports.count_by_month(_docs(spark, data_dir))


def count_by_year_month(spark, data_dir):
    """Incidents and casualties per (year, month), for a monthly trend line."""
    return reports.count_by_year_month(_docs(spark, data_dir))


def region_year_trend(spark, data_dir):
    """Incidents and casualties per (region, year), for one trend line per region."""
    return reports.region_year_trend(_docs(spark, data_dir))


def region_attack_matrix(spark, data_dir):
    """Incidents and casualties for every (region, attack type) pair that occurs."""
    return reports.region_attack_matrix(_docs(spark, data_dir))


def casualties_by_region(spark, data_dir):
    """Casualties (NULL counts read as 0) per region, largest first, ranked."""
    return reports.casualties_by_region(_docs(spark, data_dir))


def casualties_by_country(spark, data_dir):
    """Killed, wounded and casualties per country, largest first, ranked, no cut."""
    return reports.casualties_by_country(_docs(spark, data_dir))


def deadliest_attack_types(spark, data_dir, k: int = 5):
    """The k attack types with the most casualties, wounded included."""
    return reports.deadliest_attack_types(_docs(spark, data_dir), k)


def deadliest_incidents(spark, data_dir, k: int = 10):
    """The k single incidents with the most casualties."""
    return reports.deadliest_incidents(_docs(spark, data_dir), k)


def casualty_quantiles(spark, data_dir):
    """Approximate median, 90th and 99th percentile of casualties per region."""
    return reports.casualty_quantiles(_docs(spark, data_dir))


def incident_casualties(spark, data_dir):
    """Both casualty totals (strict and NULL-as-zero) and the severity band of every incident."""
    return reports.incident_casualties(_docs(spark, data_dir))


def severity_distribution(spark, data_dir):
    """Incidents per severity band."""
    return reports.severity_distribution(_docs(spark, data_dir))


def severity_by_region(spark, data_dir):
    """Incidents per (region, severity band)."""
    return reports.severity_by_region(_docs(spark, data_dir))


def top_countries(spark, data_dir, k: int = 10):
    """The k most frequent countries, ties by name."""
    return reports.top_countries(_docs(spark, data_dir), k)


def top_attack_types(spark, data_dir, k: int = 8):
    """The k most frequent attack types, ties by name."""
    return reports.top_attack_types(_docs(spark, data_dir), k)


def top_groups(spark, data_dir, k: int = 20):
    """The k perpetrator groups named in the most incidents; Unknown is a group like any other."""
    return reports.top_groups(_docs(spark, data_dir), k)


def attack_type_share(spark, data_dir, k: int = 8):
    """The top k attack types, each as a percentage of those k types' incidents."""
    return reports.attack_type_share(_docs(spark, data_dir), k)


def country_share(spark, data_dir):
    """Every country's percentage of all incidents with a country, no cut."""
    return reports.country_share(_docs(spark, data_dir))


def top_cities_per_country(spark, data_dir, k: int = 3):
    """The k cities with the most incidents within every country."""
    return reports.top_cities_per_country(_docs(spark, data_dir), k)


def terms_by_year(spark, data_dir, size: int = 50):
    """Incidents per year ordered by count, the largest buckets kept and the rest counted."""
    return reports.terms_by_year(_docs(spark, data_dir), size)


def terms_by_country(spark, data_dir, size: int = 10):
    """Incidents per exact country name, the largest buckets kept and the rest counted."""
    return reports.terms_by_country(_docs(spark, data_dir), size)


def attack_outcome_rates(spark, data_dir):
    """Per attack type, the share of known outcomes that succeeded and that were suicide attacks."""
    return reports.attack_outcome_rates(_docs(spark, data_dir))


def casualties_by_group(spark, data_dir):
    """Killed, wounded and casualties per perpetrator group, most casualties first."""
    return reports.casualties_by_group(_docs(spark, data_dir))


def suicide_share_by_year(spark, data_dir):
    """Per year, the share of incidents with a known flag that were suicide attacks."""
    return reports.suicide_share_by_year(_docs(spark, data_dir))


def weapon_attack_matrix(spark, data_dir):
    """Incidents and casualties for every (weapon type, attack type) pair that occurs."""
    return reports.weapon_attack_matrix(_docs(spark, data_dir))


def group_campaigns(spark, data_dir, max_gap_days: int = 30):
    """Each perpetrator group's incidents joined into campaigns without long breaks."""
    return patterns.group_campaigns(_docs(spark, data_dir), max_gap_days)


def country_surge_months(spark, data_dir, deviations: int = 3):
    """Months in which a country had far more incidents than in its twelve months before."""
    return patterns.country_surge_months(_docs(spark, data_dir), deviations)


def incident_map_tiles(spark, data_dir, max_zoom: int = 10):
    """Incidents and casualties per map tile at every zoom level."""
    return patterns.map_tiles(_docs(spark, data_dir), max_zoom)


def index_null_profile(spark, data_dir):
    """Per index field, how many documents hold NULL and how many hold an empty string."""
    return reports.null_profile(_docs(spark, data_dir))


def ingest_daily_volume(spark, data_dir):
    """Documents written to the index per UTC day of processing time."""
    return reports.ingest_daily_volume(_docs(spark, data_dir))


def exploration_report(spark, data_dir):
    """Every figure of the index overview in long format, from one scan of the index."""
    return exploration.exploration_report(_docs(spark, data_dir))


def index_scan(spark, data_dir):
    """Every document with typed fields; timestamp text read as a UTC instant."""
    return _docs(spark, data_dir).withColumn("timestamp", timestamps.parse_timestamp("timestamp"))


def parse_timestamp(spark, data_dir):
    """Every document's timestamp text next to the UTC instant it names under the accepted formats."""
    return _docs(spark, data_dir).select(
        "eventid", F.col("timestamp").alias("timestamp_text"),
        timestamps.parse_timestamp("timestamp").alias("timestamp"))


# -- text ------------------------------------------------------------------------------------------

def tokenize(spark, data_dir):
    """Word tokens of the plainly analysed text fields of every document."""
    return search.tokenize_fields(_docs(spark, data_dir))


def tokenize_stopwords(spark, data_dir):
    """Word tokens, English stop words removed, of the stop-word-analysed fields."""
    return search.tokenize_stopword_fields(_docs(spark, data_dir))


def text_match(spark, data_dir, field: str = "country_txt", query: str = "Republic",
               mode: str = "match"):
    """Documents whose field matches a search text, by word or by exact value."""
    return search.text_match(_docs(spark, data_dir), field, query, mode)


def search_hit_counts(spark, data_dir):
    """How many documents each stored search request matches, 0 included."""
    return search.search_hit_counts(read_table(spark, data_dir, SEARCH_REQUESTS),
                                    _docs(spark, data_dir))


def search_top_documents(spark, data_dir, k: int = 10):
    """The k most relevant incidents for each stored search request, best first."""
    return ranked_search.top_documents(read_table(spark, data_dir, SEARCH_REQUESTS), _docs(spark, data_dir), k)


def summary_term_frequency(spark, data_dir):
    """Per summary word: documents containing it and total occurrences, no cut."""
    return search.summary_term_frequency(_docs(spark, data_dir))


def document_token_counts(spark, data_dir):
    """Per shared document: word tokens without stop words, and distinct ones."""
    return search.document_token_counts(read_table(spark, data_dir, DOCUMENTS))


# -- CSV input -----------------------------------------------------------------------------------

def csv_discover(spark, data_dir):
    """The input CSV files (named exactly gtd.csv at any depth) with their line counts; fails if none."""
    return csv_files.discover_from_rows(read_table(spark, data_dir, CSV_ROWS))


def csv_scan(spark, data_dir):
    """The nine used raw cells of every input line with its file and line, unchanged."""
    return cleaning.scan_columns(_lines(spark, data_dir))


def reject_rows(spark, data_dir):
    """Input lines the load rejects for an unreadable date part, with the failing field and cell."""
    return cleaning.reject_rows(_lines(spark, data_dir))


def reject_reason_counts(spark, data_dir):
    """Rejected input lines per first failing date part."""
    return cleaning.reject_reason_counts(_lines(spark, data_dir))


def ingest_counts(spark, data_dir):
    """Lines a load publishes and lines it rejects."""
    return cleaning.ingest_counts(_lines(spark, data_dir))


def conform_schema(spark, data_dir):
    """Typed lines, written in one pass with the rejected ones in their own folder
    (``rejected=true``) apart from the conforming ones."""
    conformed = cleaning.conform(_lines(spark, data_dir))
    run = new_run_dir(spark, "conform_schema")
    conformed.write.partitionBy("rejected").parquet(run)
    return spark.read.schema(conformed.schema).parquet(run).select(*conformed.columns)


def geo_point(spark, data_dir):
    """Every input line's coordinates as a range-checked (lat, lon) pair, or NULL."""
    return cleaning.geo_points(_lines(spark, data_dir))


def boolean_flags(spark, data_dir):
    """Every input line's success, suicide and extended cells typed as booleans."""
    return cleaning.boolean_flags(_lines(spark, data_dir))


def csv_duplicate_eventids(spark, data_dir):
    """Ids on more than one input line, with their files and distinct contents."""
    return csv_quality.duplicate_eventids(_lines(spark, data_dir))


def country_label_variants(spark, data_dir):
    """Raw country names that differ only in case or surrounding white space."""
    return csv_quality.country_label_variants(_lines(spark, data_dir))


def csv_ingest_publish(spark, data_dir):
    """Publish the accepted CSV lines as JSON messages and read them back."""
    run = new_run_dir(spark, "csv_ingest_publish")
    csv_files.discover_from_rows(read_table(spark, data_dir, CSV_ROWS))
    result = ingest.publish(spark, _lines(spark, data_dir), f"{run}/topic", f"{run}/rejected")
    return ingest.read_published(spark, result.topic_dir)


def csv_backfill_keyed_table(spark, data_dir):
    """The keyed table loaded from CSV in one batch: cleaned, rejects quarantined, newest line per id."""
    run = new_run_dir(spark, "csv_backfill")
    table = keyed_jobs.backfill_from_csv(spark, _lines(spark, data_dir), f"{run}/table",
                                         f"{run}/quarantine")
    return table.read().select(*keyed_jobs.BACKFILL_COLUMNS)


# -- topic ------------------------------------------------------------------------------------------

def json_decode(spark, data_dir):
    """Every distinct topic record decoded into the ten event fields, with a corruption flag."""
    return topic_analysis.json_decode(_messages(spark, data_dir))


def upsert_quarantine(spark, data_dir):
    """Distinct topic records refused by the keyed table for a missing or blank eventid."""
    return topic_analysis.upsert_quarantine(_messages(spark, data_dir))


def eventid_versions(spark, data_dir):
    """Ids sent more than once: records, distinct payload versions, first and last seen."""
    return topic_analysis.eventid_versions(_messages(spark, data_dir))


def approx_distinct_eventids(spark, data_dir):
    """Estimated distinct eventids per topic partition and overall (HyperLogLog++)."""
    return topic_analysis.approx_distinct_eventids(_messages(spark, data_dir))


def message_field_inventory(spark, data_dir):
    """Every top-level JSON key in the topic, how many records hold it, and whether it is declared."""
    return topic_analysis.message_field_inventory(_messages(spark, data_dir))


def late_records(spark, data_dir):
    """Records older than an earlier-offset record of the same partition, with the lag."""
    return topic_analysis.late_records(_messages(spark, data_dir))


def topic_index_reconciliation(spark, data_dir):
    """Distinct ids found only in the topic, only in the index, and in both."""
    return topic_analysis.topic_index_reconciliation(_messages(spark, data_dir),
                                                     _docs(spark, data_dir))


def keyed_snapshot_compact(spark, data_dir):
    """A fresh snapshot of the keyed table from the whole topic, committed atomically."""
    run = new_run_dir(spark, "keyed_snapshot")
    table = keyed_jobs.compact_from_topic(spark, _messages(spark, data_dir), f"{run}/table")
    return table.read().select(*KEYED_COLUMNS)


def merge_topic_into_index(spark, data_dir):
    """The index after merging the topic's newest versions, replacing or inserting whole documents."""
    run = new_run_dir(spark, "merged_index")
    table = keyed_jobs.merge_into_index(spark, _docs(spark, data_dir),
                                        _messages(spark, data_dir), f"{run}/table")
    return table.read().select(*keyed_jobs.MERGED_COLUMNS)


RECREATED_COLUMNS = [
    *shared_index.COMMON, "provstate", "city", "targtype1_txt", "gname", "weaptype1_txt", "casualties", "timestamp",
    "location", "summary", "success", "suicide", "extended", "processed_timestamp",
]


def index_recreate(spark, data_dir):
    """The index dropped, created empty with its declared fields, and loaded with every valid document."""
    run = new_run_dir(spark, "index_recreate")
    table = shared_index.recreate_index(_docs(spark, data_dir), f"{run}/table", replace=True)
    return table.read().select(*RECREATED_COLUMNS)


def index_shared_writers(spark, data_dir):
    """One keyed table that stored documents, CSV lines and the topic stream all write to."""
    table = shared_index.shared_table(spark, f"{new_run_dir(spark, 'index_shared_writers')}/table")
    shared_index.load(table, shared_index.csv_versions(_lines(spark, data_dir)), "csv")
    run_available(upsert.start_upsert(_message_stream(spark, data_dir), table, trigger=AVAILABLE_NOW,
                                      rows_of=shared_index.topic_versions))
    shared_index.load(table, shared_index.index_versions(_docs(spark, data_dir)), "index")
    return shared_index.read_shared(table)


# -- streams ------------------------------------------------------------------------------------------

def _written_or_empty(spark: SparkSession, read, schema) -> DataFrame:
    """What a stream wrote, or an empty frame of its schema when no batch ran
    (an empty topic writes nothing)."""
    try:
        return read()
    except FileNotFoundError:
        return spark.createDataFrame([], schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def stream_console_enrich(spark, data_dir):
    """The console stream: prints each micro-batch untruncated and keeps every row."""
    run = new_run_dir(spark, "stream_console_enrich")
    stream = _message_stream(spark, data_dir)
    q = enrich_stream.start_console_capture(stream, f"{run}/out", f"{run}/checkpoint",
                                            AVAILABLE_NOW)
    run_available(q)
    return _written_or_empty(spark, lambda: enrich_stream.read_capture(spark, f"{run}/out"),
                             enrich_stream.enriched_events(stream).schema)


def stream_upsert_index(spark, data_dir):
    """The keyed table after streaming the topic into it, newest version per eventid."""
    run = new_run_dir(spark, "stream_upsert_index")
    stream = _message_stream(spark, data_dir)
    table = upsert.keyed_table(spark, f"{run}/table")
    run_available(upsert.start_upsert(stream, table, trigger=AVAILABLE_NOW))
    schema = keyed_rows(decode_with_version(stream)).select(*KEYED_COLUMNS).schema
    return _written_or_empty(spark, lambda: table.read().select(*KEYED_COLUMNS), schema)


def _appended(spark, name, stream):
    """Run an appending stream to the end of the topic and read what it wrote."""
    run = new_run_dir(spark, name)
    q = feed.start_append(stream, f"{run}/out", f"{run}/checkpoint", AVAILABLE_NOW)
    run_available(q)
    return q, _written_or_empty(
        spark, lambda: spark.read.schema(stream.schema).parquet(f"{run}/out"), stream.schema)


def stream_dedup_replays(spark, data_dir):
    """The topic streamed with replayed copies dropped, each record delivered once."""
    _, out = _appended(spark, "stream_dedup_replays",
                       feed.dedup_replays(_message_stream(spark, data_dir)))
    return out


def _running(spark, data_dir, name, counts_of, key):
    """Run a running-count stream to the end of the topic and read its table."""
    run = new_run_dir(spark, name)
    table = stream_counts.counts_table(spark, f"{run}/table", key)
    counted = counts_of(_message_stream(spark, data_dir))
    run_available(stream_counts.start_counts(counted, table, trigger=AVAILABLE_NOW))
    return _written_or_empty(spark, lambda: stream_counts.read_counts(table), counted.schema)


def stream_country_counts(spark, data_dir):
    """Running record counts per country over the topic stream."""
    return _running(spark, data_dir, "stream_country_counts", stream_counts.country_counts,
                    "country_txt")


def stream_severity_counts(spark, data_dir):
    """Running record counts per severity band over the topic stream."""
    return _running(spark, data_dir, "stream_severity_counts", stream_counts.severity_counts,
                    "severity_level")


def keyed_table_history(spark, data_dir):
    """Every version of every incident that the stream applied, with the micro-batch that read it first."""
    run = new_run_dir(spark, "keyed_table_history")
    run_available(history.start_history(_message_stream(spark, data_dir), run, trigger=AVAILABLE_NOW))
    return _written_or_empty(spark, lambda: history.read_history(spark, run), history.HISTORY_SCHEMA)


def stream_late_records(spark, data_dir, delay: str = "1 hour"):
    """Late topic records found on the stream; once it has drained, those of ``late_records``."""
    run = new_run_dir(spark, "stream_late_records")
    run_available(late.start_late(_message_stream(spark, data_dir), run, trigger=AVAILABLE_NOW, delay=delay))
    return late.read_late(spark, run)


def stream_dashboard_totals(spark, data_dir):
    """Incidents and casualties per year, month, country, region and attack type, kept current by the topic stream."""
    run = new_run_dir(spark, "stream_dashboard_totals")
    run_available(dashboard.start_totals(_message_stream(spark, data_dir), run, trigger=AVAILABLE_NOW))
    return dashboard.read_totals(spark, run)


def stream_hourly_ingest_counts(spark, data_dir):
    """Records per UTC hour of producer time, late records counted in their own hour."""
    return _running(spark, data_dir, "stream_hourly_ingest_counts", stream_counts.hourly_counts,
                    "window_start").select("window_start", "window_end", "records")


def stream_progress(spark, data_dir):
    """Input records of every micro-batch of the topic stream."""
    run = new_run_dir(spark, "stream_progress")
    q = feed.start_progress(_message_stream(spark, data_dir), f"{run}/progress",
                            f"{run}/checkpoint", AVAILABLE_NOW)
    run_available(q)
    return _written_or_empty(spark, lambda: feed.read_progress(spark, f"{run}/progress"),
                             "batch_id long, records long")


def stream_rate_limit(spark, data_dir, max_records: int = 10_000):
    """Stream the topic at most ``max_records`` per micro-batch.

    The topic is first published as segment files of at most ``max_records``
    records, and the stream takes one segment per micro-batch.
    """
    run = new_run_dir(spark, "stream_rate_limit")
    write_topic(_messages(spark, data_dir), f"{run}/topic", max_records_per_file=max_records)
    stream = stream_topic(spark, f"{run}/topic", max_files_per_trigger=1)
    q, out = _appended(spark, "stream_rate_limit_out", stream.select("partition", "offset", "timestamp"))
    feed.check_rate_limit(q, max_records)
    return out


def stream_start_position(spark, data_dir, start: str = "2026-02-15 00:00:00"):
    """Stream from the first offset of each partition at or after ``start`` (an
    instant, "earliest" or "latest").  The starting offsets are resolved once, when
    the query starts, and kept fixed for its whole run."""
    starts = materialize(feed.start_offsets_table(_messages(spark, data_dir), start))
    _, out = _appended(spark, "stream_start_position",
                       feed.from_offsets(_message_stream(spark, data_dir), starts))
    return out
