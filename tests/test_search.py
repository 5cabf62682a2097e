"""Search over made-up incidents, against plain loops over all of them."""

import random

import pytest

from incidentflow.operators import ranked_search, search
from incidentflow.schema import SEARCHABLE_FIELDS
from test_plans import plan_of

WORDS = ["bomb", "police", "market", "bridge", "north", "river", "convoy", "school"]


@pytest.fixture()
def tables(spark):
    draw = random.Random(4)
    texts = {f"e{i:03}": {f: " ".join(draw.choices(WORDS, k=draw.randint(1, 6))) if f in ("city", "summary") else None
                          for f in SEARCHABLE_FIELDS} for i in range(300)}
    asked = [(i, draw.choice(["city", "summary"]), "match", " ".join(draw.sample(WORDS, i % 4 + 1))) for i in range(24)]
    docs = spark.createDataFrame([(e, *t.values()) for e, t in texts.items()], "eventid string, " + ", ".join(f"{f} string" for f in SEARCHABLE_FIELDS))
    return texts, asked, spark.createDataFrame(asked, "request_id long, field string, mode string, query string"), docs.repartition(3)


def test_hits_are_counted_without_a_row_for_each_search_and_document(tables):
    texts, asked, requests, docs = tables
    got = search.search_hit_counts(requests, docs)
    assert {r.request_id: r.hits for r in got.collect()} == {
        i: sum(bool(set(query.split()) & set(t[field].split())) for t in texts.values()) for i, field, _, query in asked}
    assert not [line for line in plan_of(got).splitlines() if "Exchange hashpartitioning(" in line and "eventid" in line]


def test_best_documents_are_the_same_in_many_blocks(tables, monkeypatch):
    _, asked, requests, docs = tables
    whole = sorted(map(tuple, ranked_search.top_documents(requests, docs, 7).collect()))
    monkeypatch.setattr(ranked_search, "VALUES", 40)
    monkeypatch.setattr(ranked_search, "SEARCHES", 5)
    assert sorted(map(tuple, ranked_search.top_documents(requests, docs, 7).collect())) == whole
    assert len(whole) == 7 * len(asked)
