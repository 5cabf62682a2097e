"""One table for all writers, recreating it, and totals that follow newer versions.  All rows are made up."""

import itertools
import json
from datetime import datetime, timedelta

import pytest
from incidentflow.schema import MESSAGE_SCHEMA
from incidentflow.streaming import dashboard

START = datetime(2026, 2, 1)
DOC = ("eventid string, iyear int, imonth int, iday int, country_txt string, region_txt string, attacktype1_txt string, "
       "nkill int, nwound int, provstate string, city string, targtype1_txt string, gname string, weaptype1_txt string, "
       "timestamp string, location struct<lat: double, lon: double>, summary string, success boolean, suicide boolean, "
       "extended boolean, processed_timestamp timestamp")


def at(minutes):
    return START + timedelta(minutes=minutes)


def doc(eventid, minutes, timestamp=None, location=None, city="c"):
    return (eventid, 2000, 1, 2, "A", "R", "T", 1, 2, "p", city, "t", "g", "w", timestamp, location, None, True, None, None, at(minutes))


def message(offset, minutes, partition=0, **event):
    return (partition, offset, at(minutes), 0, "incidents", None, json.dumps(event).encode())


def messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def line(eventid, minutes, number, iyear="1999", file="d/gtd.csv"):
    return (file, at(minutes), number, eventid, iyear, "1", "1", "L", "R", "T", "5", "")


LINE = ("src_file string, src_modified timestamp, src_line long, eventid string, iyear string, imonth string, iday string, "
        "country_txt string, region_txt string, attacktype1_txt string, nkill string, nwound string")


BATCHES = [
    [message(1, 1, eventid="a", iyear=2000, country_txt="X", nkill=1), message(2, 2, eventid="b", iyear=2000, country_txt="X", nkill=2)],
    [message(3, 3, eventid="a", iyear=2001, country_txt="", nkill=None, nwound=4), message(1, 1, eventid="a", iyear=2000, country_txt="X", nkill=1)],
    [message(4, 0, eventid="b", iyear=1999, nkill=50), message(5, 9, eventid="", iyear=1999), message(6, 4, eventid="c", imonth=0)],
]
TOTALS = [("country_txt", "", 1, 4), ("country_txt", "X", 1, 2), ("imonth", "0", 1, 0), ("iyear", "2000", 1, 2), ("iyear", "2001", 1, 4)]


@pytest.mark.parametrize("crash_after", ["totals", "incidents"])
def test_a_batch_that_runs_again_changes_totals_once(spark, scratch, crash_after, monkeypatch):
    handle = dashboard.update_totals(spark, scratch, "w", 100)
    handle(messages(spark, BATCHES[0]), 0)
    if crash_after == "totals":
        with monkeypatch.context() as patched:
            patched.setattr(dashboard.KeyedTable, "upsert_batch", failing_for_incidents(dashboard.KeyedTable.upsert_batch))
            with pytest.raises(OSError):
                handle(messages(spark, BATCHES[1]), 1)
    else:
        handle(messages(spark, BATCHES[1]), 1)
    handle(messages(spark, BATCHES[1]), 1)
    handle(messages(spark, BATCHES[2]), 2)
    assert sorted(map(tuple, dashboard.read_totals(spark, scratch).collect())) == TOTALS


def failing_for_incidents(upsert):
    def failing(table, *args):
        if table.path.endswith("/incidents"):
            raise OSError("made up for the test")
        upsert(table, *args)
    return failing
