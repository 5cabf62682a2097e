"""Command line.

    python -m incidentflow --list
    python -m incidentflow JOB DATA_DIR [--rows N] [--master local[8]]
    python -m incidentflow publish CSV_DIR TOPIC_DIR
    python -m incidentflow backfill CSV_DIR TABLE_DIR
    python -m incidentflow load CSV_DIR TARGET_DIR
    python -m incidentflow console TOPIC_DIR CHECKPOINT_DIR [--every "10 seconds"]
    python -m incidentflow upsert TOPIC_DIR TABLE_DIR [--every "30 seconds"]

A job runs over a data folder and prints its result; streaming jobs run over the
available records and stop.  ``publish`` and ``backfill`` load every ``gtd.csv`` below a
folder into a new topic folder or the keyed table; refused lines go to ``TOPIC_DIR_rejected``
or the table's ``_quarantine`` folder.  ``load`` does both
in one go, into new folders below ``TARGET_DIR``.  ``console`` and ``upsert`` are live streams over a
file-backed topic folder: they print enriched records, or keep the keyed table
current, on every trigger until stopped, resuming from their checkpoint.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import uuid

from incidentflow import jobs
from incidentflow.session import build_session

LIVE = ("console", "upsert")
LOADS = ("publish", "backfill", "load")


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def run_live(kind: str, topic_dir: str, target: str, every: str | None, master: str | None) -> None:
    from incidentflow.sources.topic import stream_topic
    from incidentflow.streaming import enrich_stream, upsert
    from incidentflow.streaming.runner import every as interval

    spark = build_session(master=master)
    stream = stream_topic(spark, topic_dir)
    if kind == "console":
        query = enrich_stream.start_console(stream, target, interval(every or enrich_stream.CONSOLE_INTERVAL))
    else:
        table = upsert.keyed_table(spark, target)
        query = upsert.start_upsert(stream, table, trigger=interval(every or upsert.INDEX_INTERVAL))
    query.awaitTermination()


def run_load(kind: str, csv_dir: str, target: str, master: str | None) -> None:
    from incidentflow.plans import folder_load, ingest, keyed_jobs
    from incidentflow.schema import CSV_USED_COLUMNS
    from incidentflow.sources.csv_files import scan_files

    spark = build_session(master=master)
    target = target.rstrip("/")
    if kind == "load":
        load = folder_load.load_folder(spark, csv_dir, target)
        print(f"{load.published.sent} lines published, {load.published.errors} rejected, "
              f"{load.table.read().count()} incidents in the table")
        return
    lines = scan_files(spark, csv_dir, columns=CSV_USED_COLUMNS)
    if kind == "publish":
        result = ingest.publish(spark, lines, target, f"{target}_rejected")
        print(f"{result.sent} lines published, {result.errors} rejected")
    else:
        table = keyed_jobs.backfill_from_csv(spark, lines, target, f"{target}/_quarantine/backfill/run={uuid.uuid4().hex}")
        print(f"{table.read().count()} incidents in the table")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="incidentflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("target", nargs="?")
    parser.add_argument("--rows", type=int, default=50)
    parser.add_argument("--master", default=None)
    parser.add_argument("--every", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names() + list(LOADS + LIVE)))
        return 0
    if args.job in LOADS + LIVE and not (args.data_dir and args.target):
        parser.error(f"{args.job} needs a folder to read and one to write")
    if args.job in LOADS:
        run_load(args.job, args.data_dir, args.target, args.master)
        return 0
    if args.job in LIVE:
        run_live(args.job, args.data_dir, args.target, args.every, args.master)
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    spark = build_session(master=args.master)
    getattr(jobs, args.job)(spark, args.data_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
