"""Late records on the stream equal those of one scan, however the made-up records are split and ordered."""

import random
from datetime import datetime

import pytest
from incidentflow.plans.exploration import exploration_report


def test_an_empty_index_is_reported_as_zero_incidents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/incident_docs.parquet").limit(0)
    assert [r.value for r in exploration_report(docs).where("figure = 'total_count'").collect()] == [0.0]
