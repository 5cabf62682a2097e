"""Schemas of the incident record in each of its forms."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of one event message, in wire order.
EVENT_FIELDS = [
    "eventid", "iyear", "imonth", "iday", "country_txt", "region_txt",
    "attacktype1_txt", "nkill", "nwound", "timestamp",
]
EVENT_SCHEMA = T.StructType([
    T.StructField("eventid", T.StringType()),
    T.StructField("iyear", T.IntegerType()),
    T.StructField("imonth", T.IntegerType()),
    T.StructField("iday", T.IntegerType()),
    T.StructField("country_txt", T.StringType()),
    T.StructField("region_txt", T.StringType()),
    T.StructField("attacktype1_txt", T.StringType()),
    T.StructField("nkill", T.IntegerType()),
    T.StructField("nwound", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
])

# Spark's Kafka source envelope; a file-backed topic carries the same columns.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The raw CSV columns the jobs read; every cell is text.
CSV_USED_COLUMNS = [
    "eventid", "iyear", "imonth", "iday", "country_txt", "region_txt",
    "attacktype1_txt", "nkill", "nwound",
]
# All data cells of a raw CSV row, in file order.
CSV_DATA_COLUMNS = [
    "eventid", "iyear", "imonth", "iday", "approxdate", "extended", "country_txt",
    "region_txt", "provstate", "city", "latitude", "longitude", "success", "suicide",
    "attacktype1_txt", "targtype1_txt", "gname", "weaptype1_txt", "nkill", "nwound",
    "summary", "nperps",
]
CSV_FILE_NAME = "gtd.csv"

GEO_POINT = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# The declared fields of the keyed incident index, in mapping order.
INDEX_FIELDS = [
    ("eventid", T.StringType()),
    ("iyear", T.IntegerType()),
    ("imonth", T.IntegerType()),
    ("iday", T.IntegerType()),
    ("country_txt", T.StringType()),
    ("region_txt", T.StringType()),
    ("provstate", T.StringType()),
    ("city", T.StringType()),
    ("attacktype1_txt", T.StringType()),
    ("targtype1_txt", T.StringType()),
    ("gname", T.StringType()),
    ("weaptype1_txt", T.StringType()),
    ("nkill", T.IntegerType()),
    ("nwound", T.IntegerType()),
    ("casualties", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("location", GEO_POINT),
    ("summary", T.StringType()),
    ("success", T.BooleanType()),
    ("suicide", T.BooleanType()),
    ("extended", T.BooleanType()),
]
INDEX_SCHEMA = T.StructType([T.StructField(n, t) for n, t in INDEX_FIELDS])

# The twenty declared index fields typed from CSV cells (all but casualties).
CONFORMED_FIELDS = [(n, t) for n, t in INDEX_FIELDS if n not in ("casualties", "timestamp")]

# Text fields analysed word by word and also kept as exact values.
PLAIN_TEXT_FIELDS = ["provstate", "city", "targtype1_txt", "gname", "weaptype1_txt"]
STOPWORD_TEXT_FIELDS = ["country_txt", "region_txt", "attacktype1_txt", "summary"]
SEARCHABLE_FIELDS = [
    "country_txt", "region_txt", "provstate", "city", "attacktype1_txt",
    "targtype1_txt", "gname", "weaptype1_txt", "summary",
]
# summary is analysed only; it has no exact-value form.
EXACT_FIELDS = [f for f in SEARCHABLE_FIELDS if f != "summary"]

ENRICHED_COLUMNS = EVENT_FIELDS + ["casualties", "severity_level", "processed_timestamp"]
