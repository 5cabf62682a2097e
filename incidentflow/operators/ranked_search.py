"""The most relevant incidents for every stored search request.

Word searches are scored by how rare the shared words are in the field and how much of the value
they make up.  Equal searches are answered once, and equal values of short fields are scored
once.  Values meet searches in blocks: a task adds up the scores of one block's values for each
search and returns the best ones only, so the matches themselves are never stored or shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentflow.functions.text import tokenize, tokenize_stopwords
from incidentflow.llm.frames import written
from incidentflow.operators.search import normalized_requests, value_counts, value_tokens
from incidentflow.schema import EXACT_FIELDS, SEARCHABLE_FIELDS, STOPWORD_TEXT_FIELDS

#: How soon further occurrences of a word stop counting, and how far long values are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Values and searches that meet in one task, on average.
VALUES, SEARCHES = 16384, 16384


def _best(hits: DataFrame, k: int) -> DataFrame:
    """The k best documents of each search; Spark cuts each task's rows to k before it shuffles them."""
    order = Window.partitionBy("search").orderBy(F.desc("score"), "eventid")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_values(values: pa.Table, wanted: pa.Table, k: int) -> pa.Table:
    """(search, eventid, score) of the k best of ``values`` for each search, ties by first_id.

    ``values`` has first_id and tokens; ``wanted`` has search, token, weight and the field's
    mean_length.
    """
    values = values.sort_by("first_id")
    lists = values["tokens"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    known = pc.unique(wanted["token"])
    token = pc.fill_null(pc.index_in(lists.flatten(), value_set=known), -1).to_numpy()
    found = token.astype(np.int64) * len(values) + np.repeat(np.arange(len(values)), lengths)
    found, times = np.unique(found[token >= 0], return_counts=True)
    token, row = np.divmod(found, max(1, len(values)))
    mean = wanted["mean_length"][0].as_py() if len(wanted) else 1.0
    part = times / (times + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths[row] / mean))
    starts = np.searchsorted(token, np.arange(len(known) + 1))

    wanted = wanted.sort_by([("search", "ascending"), ("token", "ascending")])
    codes = pc.index_in(wanted["token"], value_set=known).to_numpy()
    weights = wanted["weight"].to_numpy()
    search = wanted["search"].combine_chunks().dictionary_encode()
    ends = np.searchsorted(search.indices.to_numpy(), np.arange(len(search.dictionary) + 1))
    best = []
    for first, end in zip(ends[:-1], ends[1:]):
        scores = np.zeros(len(values))
        for code, weight in zip(codes[first:end], weights[first:end]):
            here = slice(starts[code], starts[code + 1])
            scores[row[here]] += weight * part[here]
        hits = np.flatnonzero(scores)
        scores = np.round(scores[hits], 6)
        if len(hits) > k:
            good = scores >= np.partition(scores, len(hits) - k)[len(hits) - k]
            hits, scores = hits[good], scores[good]
        top = np.argsort(-scores, kind="stable")[:k]
        best.append((hits[top], scores[top]))
    rows = np.concatenate([np.zeros(0, np.int64), *(h for h, _ in best)])
    return pa.table({
        "search": search.dictionary.take(pa.array(np.repeat(np.arange(len(best)), [len(h) for h, _ in best]).astype(np.int64))),
        "eventid": values["first_id"].combine_chunks().take(pa.array(rows)),
        "score": np.concatenate([np.zeros(0), *(s for _, s in best)])})


def _word_hits(searches: DataFrame, values: DataFrame, k: int) -> DataFrame:
    """(search, eventid, score): the best values, named by their first documents, for searches with field and tokens."""
    asked = written(searches.select("search", "field", F.explode("tokens").alias("token")).groupBy("search", "field", "token").agg(
        F.count(F.lit(1)).alias("repeats")), "search_tokens")
    length = F.size("tokens")
    fields = (values.groupBy("field").agg(
        F.sum("documents").alias("n_docs"), (F.sum(length * F.col("documents")) / F.sum("documents")).alias("mean_length"),
        F.ceil(F.count(F.lit(1)) / VALUES).alias("blocks"))
        .join(asked.groupBy("field").agg(F.ceil(F.countDistinct("search") / SEARCHES).alias("parts")), "field"))
    # One row for each of at most nine fields.
    fields = F.broadcast(written(fields, "search_fields"))
    holders = (values.select("field", "documents", F.explode(F.array_distinct("tokens")).alias("token"))
               .join(asked.select("field", "token").distinct(), ["field", "token"], "left_semi")
               .groupBy("field", "token").agg(F.sum("documents").alias("n_holders")))
    rarity = F.log(1 + (F.col("n_docs") - F.col("n_holders") + 0.5) / (F.col("n_holders") + 0.5))
    wanted = written(asked.join(holders, ["field", "token"]).join(fields, "field")
                     .select("field", "search", "token", (F.col("repeats") * rarity).alias("weight"), "mean_length", "blocks",
                             F.expr("pmod(xxhash64(search), parts)").alias("part")), "search_weights")

    keys = ["field", "block", "part"]
    placed = (values.join(fields, "field").withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
              .select("field", F.expr("pmod(xxhash64(first_id), blocks)").alias("block"), "part", "first_id", "tokens"))
    wanted = wanted.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).drop("blocks")

    hits = placed.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(
        lambda some, asking: best_values(some, asking, k), "search string, eventid string, score double")
    return _best(hits, k).drop("rank")


def top_documents(requests: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """request_id, rank, eventid and score of the k best documents of each request, ties by eventid.

    ``match`` requests find documents that share a word with the query.  ``term`` requests find
    exact values, which all score 1.  Unknown fields and modes, and ``term`` on summary, find nothing.
    """
    reqs = normalized_requests(requests).where(F.col("field").isin(SEARCHABLE_FIELDS))
    tokens = F.when(F.col("field").isin(STOPWORD_TEXT_FIELDS), tokenize_stopwords("query")).otherwise(tokenize("query"))
    by_word = reqs.where("mode = 'match'").withColumn("tokens", F.array_sort(tokens)).where(F.size("tokens") > 0)
    by_word = by_word.withColumn("search", F.sha2(F.to_json(F.struct("field", "tokens")), 256))
    exact = (reqs.where((F.col("mode") == "term") & F.col("field").isin(EXACT_FIELDS) & F.col("query").isNotNull())
             .withColumn("search", F.sha2(F.to_json(F.struct("field", "query")), 256)))

    counts = written(value_counts(docs), "search_values")
    summaries = docs.where("summary is not null").select(
        F.lit("summary").alias("field"), F.col("summary").alias("value"), F.lit(1).cast("long").alias("documents"), F.col("eventid").alias("first_id"))
    values = written(value_tokens(counts.unionByName(summaries)).drop("value").where(F.size("tokens") > 0), "search_words")
    searches = by_word.select("search", "field", "tokens").distinct()
    word_hits = written(_word_hits(searches, values, k).join(searches.select("search", "field"), "search"), "search_hits")

    # A value's documents score the same, so that its first ones are enough.
    value_hits = word_hits.withColumnRenamed("eventid", "first_id").join(counts, ["field", "first_id"])
    value_hits = written(value_hits.select("search", "field", "value", "score").unionByName(
        exact.select("search", "field", F.col("query").alias("value"), F.lit(1.0).alias("score")).distinct()), "search_value_hits")
    entries = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in EXACT_FIELDS))
    first = Window.partitionBy("field", "value").orderBy("eventid")
    owners = (docs.select("eventid", F.explode(entries).alias("v")).select("eventid", "v.*")
              .join(value_hits.select("field", "value").distinct(), ["field", "value"], "left_semi")
              .withColumn("place", F.row_number().over(first)).where(F.col("place") <= k).drop("place"))
    hits = (value_hits.join(owners, ["field", "value"]).select("search", "eventid", "score")
            .unionByName(word_hits.where("field = 'summary'").select("search", "eventid", "score")))
    return (by_word.select("request_id", "search").unionByName(exact.select("request_id", "search"))
            .join(_best(hits, k), "search").select("request_id", "rank", "eventid", "score"))
