"""Column functions on literal rows: coercion, timestamps, enrichment, text, JSON."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incidentflow.functions import enrich, text
from incidentflow.functions.codec import decode_events, encode_event


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


CASES = [  # (nkill, nwound, strict, band, filled)
    (0, 0, 0, "Low", 0), (1, 0, 1, "Medium", 1), (4, 6, 10, "Medium", 10),
    (5, 6, 11, "High", 11), (20, 30, 50, "High", 50), (21, 30, 51, "Critical", 51),
    (-2, 0, -2, "Medium", -2), (None, 4, None, "Critical", 4),
    (2147483647, 1, 2147483648, "Critical", 2147483648),
]


def test_casualties_and_bands(spark):
    df = spark.createDataFrame([c[:2] for c in CASES], "nkill int, nwound int")
    got = df.select(enrich.casualties_strict(), enrich.severity_band(enrich.casualties_strict()),
                    enrich.casualties_filled()).collect()
    assert [tuple(r) for r in got] == [c[2:] for c in CASES]


def test_month_labels_follow_value(spark):
    got = one_col(spark, [0, 1, 12, 13, None], enrich.month_label, "int")
    assert got == ["Unknown", "Jan", "Dec", "Unknown", "Unknown"]


@pytest.mark.parametrize("value,plain,stopped", [
    ("Bosnia and Herzegovina", ["bosnia", "and", "herzegovina"], ["bosnia", "herzegovina"]),
    ("Bombing/Explosion", ["bombing", "explosion"], ["bombing", "explosion"]),
    ("People's Republic of the Congo", ["people's", "republic", "of", "the", "congo"],
     ["people's", "republic", "congo"]),
    ("São Tomé", ["são", "tomé"], ["são", "tomé"]),
    ("U.S. Embassy, 2nd floor", ["u.s", "embassy", "2nd", "floor"], ["u.s", "embassy", "2nd", "floor"]),
    ("THE the The", ["the", "the", "the"], []),
    ("", [], []),
    (None, None, None),
])
def test_analyzers(spark, value, plain, stopped):
    assert one_col(spark, [value], text.tokenize) == [plain]
    assert one_col(spark, [value], text.tokenize_stopwords) == [stopped]


def test_decode_cases(spark):
    # Broken and odd JSON values made up for the test.
    values = ['{"nkill":"3","nwound":4}', '{"eventid": "1", "iyear": 2010, "nkill": 3',
              "not json", None, "[1, 2]", '{"eventid":"9","gname":"x","nkill":2147483647}', ""]
    df = spark.createDataFrame([(None if v is None else bytearray(v, "utf-8"),) for v in values],
                               "value binary")
    rows = decode_events(df).collect()
    assert rows[0]["nkill"] is None and rows[0]["nwound"] == 4 and rows[0]["corrupt"] is False
    for i in (1, 2, 3, 4, 6):
        assert rows[i]["corrupt"] is True
        assert all(rows[i][f] is None for f in ("eventid", "iyear", "nkill"))
    assert rows[5]["eventid"] == "9" and rows[5]["nkill"] == 2147483647 and not rows[5]["corrupt"]


def test_encode_writes_nulls(spark):
    df = spark.createDataFrame([("a", None)], "eventid string, nkill int")
    assert df.select(encode_event("eventid", "nkill")).collect()[0][0] == '{"eventid":"a","nkill":null}'


def test_decode_refuses_non_text_for_text_keys(spark):
    # Mistyped JSON values made up for the test.
    values = ['{"eventid": 123, "country_txt": "A", "nkill": 1}',
              '{"eventid":"x","region_txt":{"a":1},"timestamp":null}',
              '{"eventid" : "y", "summary_of": "eventid"}']
    df = spark.createDataFrame([(bytearray(v, "utf-8"),) for v in values], "value binary")
    rows = decode_events(df).collect()
    assert rows[0]["eventid"] is None and rows[0]["country_txt"] == "A" and rows[0]["nkill"] == 1
    assert rows[1]["eventid"] == "x" and rows[1]["region_txt"] is None and rows[1]["timestamp"] is None
    assert rows[2]["eventid"] == "y"


def test_decode_accepts_one_whole_object_and_typed_text_only(spark):
    # Broken messages made up for the test.
    cases = [('{"eventid":"a"}{"eventid":"b"}', None, True), ('{"eventid":"a"} junk}', None, True),
             ('{"eventid":"a"},{"eventid":"b"}', None, True), ('{"x":{"eventid":"q"},"eventid":5}', None, False),
             ('{"eventid":{"a":"b"}}', None, False), (' {"event\\u0069d":"a"} ', "a", False)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, value string")
    got = decode_events(df, ["i"], fields=["eventid"]).orderBy("i").collect()
    assert [(r.eventid, r.corrupt) for r in got] == [c[1:] for c in cases]


@pytest.mark.parametrize("value", [
    "{'eventid':'a'}", '{"eventid":"a\tb"}', '{"eventid":"a"} x', '{"eventid":"a"}{"eventid":"b"}', '{"eventid":"a"}]',
    '{"eventid":"a"},{"eventid":"b"}', '{"eventid":"a"},"nkill":2', '{"eventid":"a",}', '{eventid:"a"}', '{"nkill":012}',
    '{"nkill":NaN}', '[{"eventid":"a"}]', "5", "null"])
def test_lenient_json_is_corrupt(spark, value):
    row = decode_events(spark.createDataFrame([(value,)], "value string")).first()
    assert row["corrupt"] and not any(row[f] is not None for f in row.asDict() if f != "corrupt")
