"""Properties: JSON encoding is undone by decoding, whatever the event values."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from incidentflow.functions.codec import decode_events, encode_event
from incidentflow.schema import EVENT_FIELDS, EVENT_SCHEMA

ints = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
texts = st.one_of(st.none(), st.text(max_size=30))
events = st.tuples(texts, ints, ints, ints, texts, texts, texts, ints, ints, texts)


@settings(max_examples=10, deadline=None)
@given(st.lists(events, min_size=1, max_size=20))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    encoded = df.select(F.encode(encode_event(*EVENT_FIELDS), "UTF-8").alias("value"))
    decoded = decode_events(encoded).drop("corrupt")
    assert sorted(map(repr, decoded.collect())) == sorted(map(repr, df.collect()))


# Dirty cell spellings made up for the test.
cells = st.one_of(st.none(), st.sampled_from(["", " ", "7", " 7 ", "+7", "-9", "007", "3.0", "n/a",
                                              "1e3", "3\n", "99999999999", "2147483647", "٣"]))
