"""The whole corpus pipeline over small made-up tables with odd rows."""

import random
import re

import corpus_pipeline


def test_stages_take_effect_and_lose_nothing_else(spark, scratch):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(900)]

    def prose():
        return ". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(rng.randint(4, 12))) + "."

    good = [prose() for _ in range(60)]
    junk = ["$$$ win 99 !!! " * rng.randint(20, 60) + str(i) for i in range(30)]
    near = good[0].replace(good[0].split()[-1], "changed")
    texts = [*good, *junk, good[1], good[1] + " ", near, None, ""]
    docs = [(i, t, "en", ["web", "books", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    labels = [(i, int(i < 60), None) for i in range(90) if i % 4]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    out = corpus_pipeline.run(spark, scratch).collect()
    assert all(r.round_trip for r in out)
    kept = {r.doc_id for r in out}
    assert not kept & set(range(60, 90)), "junk is rejected"
    assert not kept & {90, 91, 92}, "exact and near copies go"
    assert len(kept & set(range(60))) > 30
    size = {s: sum(len(re.findall(r"\S+", texts[r.doc_id] or "")) for r in out if r.source == s) for s in ("web", "books", None)}
    assert size["books"] > size["web"] > size[None] > 0


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_texts_are_encoded_and_decoded_in_turn(spark, scratch):
    docs = spark.createDataFrame([(1, "web", "A bridge."), (2, None, None)], "doc_id long, source string, text string")
    coded = corpus_pipeline.tokens(spark, docs, scratch)
    assert coded._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.n_tokens == len(r.ids), r.round_trip) for r in coded.collect()) == [(1, True, True), (2, True, True)]
