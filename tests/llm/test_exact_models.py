"""Code lengths and fitted budgets against plain versions, and operators on empty tables and long texts."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidentflow.llm import byte_bpe
from incidentflow.llm.language_id import identify_languages, learn_languages, predict_languages
from incidentflow.llm.license_scan import scan_licenses
from incidentflow.llm.quality import score_quality
from incidentflow.llm.repeated_passages import remove_repeats
from incidentflow.llm.source_mix import fit_budget, mix_sources
from incidentflow.llm.url_filter import judge_urls

# Texts made up for the test.
TEXTS = {"one": ["the cat and the dog", "that is the end of it", "then they thought"],
         "two": ["der hund und die katze", "das ist das ende", "und dann dachten sie"]}


def coded_bits(learnt, text):
    """The bits of a text, byte by byte, escaping to shorter contexts."""
    counts = [defaultdict(Counter) for _ in range(4)]
    for known in learnt:
        data = b"\n\n\n" + known.encode()
        for at, length in itertools.product(range(3, len(data)), range(4)):
            counts[length][data[at - length:at]][data[at]] += 1
    data, bits = b"\n\n\n" + text.encode(), 0.0
    for at in range(3, len(data)):
        for length in (3, 2, 1, 0):
            seen = counts[length].get(data[at - length:at])
            if not seen:
                continue
            total = sum(seen.values()) + len(seen)
            if data[at] in seen:
                bits += math.log2(total / seen[data[at]])
                break
            bits += math.log2(total / len(seen))
        else:
            bits += 8
    return bits


def test_code_lengths_match_coding_byte_by_byte(spark):
    model = learn_languages(spark.createDataFrame([(k, t) for k, v in TEXTS.items() for t in v], "lang string, text string"))
    texts = ["the hund", "das thing", "zzz é", "x", "and then the end is " * 40]
    wanted = [[coded_bits(TEXTS[lang], t) for lang in model.costs] for t in texts]
    assert np.allclose(model.code_lengths([t.encode() for t in texts]), wanted, rtol=1e-5)
    own = spark.createDataFrame([("the end", 7)], "text string, found int")
    row = predict_languages(own, model).first()
    assert (row.found, row.lang_pred) == (7, "one")


def test_long_texts_count_to_their_end(spark):
    text = "the cat and the dog " * 5 + "und das ist die katze " * 60000
    rows = [(3 * i, t, k) for i, (k, t) in enumerate((k, t) for k, v in TEXTS.items() for t in v)]
    got = identify_languages(spark.createDataFrame([*rows, (100, text, None)], "doc_id long, text string, lang string"), folds=1, fold=1)
    assert got.where("doc_id = 100").first().lang_pred == "two"


def test_budgets_are_filled_as_well_as_any_choice_can():
    rng = np.random.default_rng(7)
    for _ in range(60):
        lengths = rng.choice(np.arange(2, 30), 4, replace=False)
        counts = rng.integers(1, 4, 4)
        budget = int(rng.integers(0, lengths @ counts + 5))
        take = fit_budget(lengths, counts, budget)
        share = np.floor(counts * min(1, budget / (lengths @ counts))).astype(int)
        assert ((share <= take) & (take <= counts)).all()
        choices = itertools.product(*(range(a, b + 1) for a, b in zip(share, counts)))
        assert lengths @ take == max(w for c in choices if (w := int(lengths @ np.array(c))) <= budget)


DOCS = "doc_id long, text string, lang string, source string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("apply", [
    lambda s, d: d.select(byte_bpe.decode(byte_bpe.encode(F.col("text"), byte_bpe.vocabulary()), byte_bpe.vocabulary())),
    lambda s, d: judge_urls(d.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"))),
    lambda s, d: remove_repeats(d),
    lambda s, d: scan_licenses(d.select("doc_id", F.col("source").alias("path"), "text")),
    lambda s, d: mix_sources(d),
    lambda s, d: score_quality(d, s.createDataFrame([], LABELS)),
    lambda s, d: identify_languages(d),
], ids=["tokens", "urls", "passages", "licences", "mix", "quality", "languages"])
def test_empty_tables_give_no_rows(spark, apply):
    assert apply(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_labels_without_a_good_document_still_give_scores(spark):
    docs = spark.createDataFrame([(i, f"some words {i}", None, None) for i in range(1, 9)], DOCS)
    labels = spark.createDataFrame([(i, 0, 0) for i in range(1, 9)], LABELS)
    scores = [r.score for r in score_quality(docs, labels).collect()]
    assert len(scores) == 8 and all(0 <= x <= 1 for x in scores)
