"""Campaigns, surges, map tiles, ranked search and version history on small made-up rows."""

import json
import math
from datetime import date, datetime

import pytest

from incidentflow.operators import patterns
from incidentflow.operators.ranked_search import top_documents
from incidentflow.operators.ranking import numbered
from incidentflow.streaming import history


def test_campaigns_end_after_more_than_thirty_days(spark):
    rows = [("G", 2001, 1, 1, "A", 1, None), ("G", 2001, 1, 31, "B", 2, 3), ("G", 2001, 1, 31, None, None, None),
            ("G", 2001, 3, 3, "A", 0, 0), ("G", 2001, 0, 5, "A", 9, 9), ("G", 2001, 2, 30, "A", 9, 9), ("g", 1, 1, 1, "A", 0, 1),
            ("Unknown", 2001, 1, 1, "A", 1, 1), ("", 2001, 1, 1, "A", 1, 1), (None, 2001, 1, 1, "A", 1, 1), ("G", None, 1, 1, "A", 1, 1)]
    docs = spark.createDataFrame(rows, "gname string, iyear int, imonth int, iday int, country_txt string, nkill int, nwound int")
    got = sorted(map(tuple, patterns.group_campaigns(docs).collect()))
    assert got == [("G", 1, date(2001, 1, 1), date(2001, 1, 31), 3, 6, 2), ("G", 2, date(2001, 3, 3), date(2001, 3, 3), 1, 0, 1),
                   ("g", 1, date(1, 1, 1), date(1, 1, 1), 1, 1, 1)]
    assert patterns.group_campaigns(docs.limit(0)).count() == 0


def test_surges_count_empty_months_and_need_more_than_the_limit(spark):
    def months(country, counts, first=2000 * 12):
        return [(country, (first + i) // 12, (first + i) % 12 + 1) for i, n in enumerate(counts) for _ in range(n)]

    flat = [1, 3] * 6  # mean 2, standard deviation 1: the limit is 5
    rows = [*months("at", [*flat, 5]), *months("above", [*flat, 6]), *months("short", [*flat[1:], 60]),
            *months("gap", [1, *[0] * 12, 2]), ("", 2000, 1), (None, 2000, 1), ("above", 2001, 0), ("above", 0, 1)]
    docs = spark.createDataFrame(rows, "country_txt string, iyear int, imonth int")
    got = {r.country_txt: tuple(r)[1:] for r in patterns.country_surge_months(docs).collect()}
    assert got == {"above": (2001, 1, 6, 2.0, 1.0), "gap": (2001, 2, 2, 0.0, 0.0)}


def test_tiles_hold_the_edges_of_the_world_and_equal_totals_on_every_zoom(spark):
    places = [(0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (85.06, 10.0), (-85.06, 179.999), (51.5, -0.12), (51.5, -0.12),
              (91.0, 0.0), (None, 0.0), (float("nan"), 0.0), (10.0, 180.1)]
    docs = spark.createDataFrame([(p, 1, None) for p in places] + [(None, 1, 1)], "location struct<lat: double, lon: double>, nkill int, nwound int")
    expected = {}
    for zoom in range(11):
        side = 2 ** zoom
        for lat, lon in places[:7]:
            x = math.floor(side * (lon + 180) / 360)
            r = math.radians(lat)
            y = -1 if lat == 90 else side if lat == -90 else math.floor(side * (1 - math.log(math.tan(r) + 1 / math.cos(r)) / math.pi) / 2)
            tile = (zoom, min(max(x, 0), side - 1), min(max(y, 0), side - 1))
            expected[tile] = expected.get(tile, 0) + 1
    got = patterns.map_tiles(docs).collect()
    assert {(r.zoom, r.x, r.y): r.incidents for r in got} == expected
    assert all(r.casualties == r.incidents for r in got)


def test_rare_words_and_short_values_rank_first(spark):
    fields = ["country_txt", "region_txt", "provstate", "city", "attacktype1_txt", "targtype1_txt", "gname", "weaptype1_txt", "summary"]
    cities = ["North Port", "Port", "Port Port of Call", "North", None, "", "Bay", "port"]
    docs = spark.createDataFrame([(f"e{i}", *(c if f == "city" else None for f in fields)) for i, c in enumerate(cities)],
                                 "eventid string, " + ", ".join(f"{f} string" for f in fields))
    requests = spark.createDataFrame([
        (1, "CITY", "Match", "north port"), (2, "city", "term", "Port"), (3, "city", "match", "port port"), (4, "summary", "term", "x"),
        (5, "nowhere", "match", "port"), (6, "city", None, "port"), (7, "city", "match", None), (8, "city", "match", "North, PORT")],
        "request_id long, field string, mode string, query string")

    def part(n, times, length, total=6, mean=10 / 6):
        return math.log(1 + (total - n + 0.5) / (n + 0.5)) * times / (times + 1.2 * (0.25 + 0.75 * length / mean))

    both = [("e0", part(2, 1, 2) + part(4, 1, 2)), ("e3", part(2, 1, 1)), ("e1", part(4, 1, 1)), ("e7", part(4, 1, 1)), ("e2", part(4, 2, 4))]
    port = sorted([("e0", part(4, 1, 2)), ("e1", part(4, 1, 1)), ("e2", part(4, 2, 4)), ("e7", part(4, 1, 1))], key=lambda h: (-h[1], h[0]))
    expected = {1: both[:3], 2: [("e1", 1.0)], 3: [(e, 2 * s) for e, s in port[:3]], 8: both[:3]}
    got = {}
    for r in top_documents(requests, docs, k=3).orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append((r.eventid, r.score))
        assert r["rank"] == len(got[r.request_id])
    assert {q: [e for e, _ in hits] for q, hits in got.items()} == {q: [e for e, _ in hits] for q, hits in expected.items()}
    assert all(s == pytest.approx(t, abs=1e-6) for q in got for (_, s), (_, t) in zip(got[q], expected[q]))


def test_numbers_run_on_across_partitions(spark):
    rows = spark.range(1000).selectExpr("if(id % 3 = 0, 'cold', 'hot') as k", "id").repartition(7)
    got = numbered(rows, ["k"], ["id"], "numbers").collect()
    for key, ids in (("cold", range(0, 1000, 3)), ("hot", [i for i in range(1000) if i % 3])):
        assert sorted((r["at"], r.id, r.total) for r in got if r.k == key) == [(n, i, len(ids)) for n, i in enumerate(ids)]
