"""Word and exact-value search over the keyed index, and token statistics.

Nine index fields are searchable by word; all but ``summary`` also by exact value.
Searches run as joins against the different values of short fields, and against sets of
documents for summaries, rather than as one scan per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentflow.functions.text import analyze, tokenize, tokenize_stopwords
from incidentflow.llm.frames import written
from incidentflow.schema import (
    EXACT_FIELDS, PLAIN_TEXT_FIELDS, SEARCHABLE_FIELDS, STOPWORD_TEXT_FIELDS,
)

def rows_count():
    """count(*) as a column."""
    return F.count(F.lit(1))


def field_tokens(docs: DataFrame, fields: list[str], analyzer=None) -> DataFrame:
    """One row per document and non-NULL field: eventid, field, tokens.

    ``analyzer`` maps a column to tokens; by default each field's own analyzer.
    """
    def tokens_of(f: str) -> Column:
        return analyze(f) if analyzer is None else analyzer(F.col(f))
    entries = F.array(*[
        F.struct(F.lit(f).alias("field"), tokens_of(f).alias("tokens")) for f in fields])
    return (docs.select("eventid", F.explode(entries).alias("e"))
            .where(F.col("e.tokens").isNotNull())
            .select("eventid", "e.field", "e.tokens"))


def tokenize_fields(docs: DataFrame) -> DataFrame:
    """Word tokens of the plainly analysed fields."""
    return field_tokens(docs, PLAIN_TEXT_FIELDS, tokenize)


def tokenize_stopword_fields(docs: DataFrame) -> DataFrame:
    """Word tokens without stop words of the stop-word-analysed fields."""
    return field_tokens(docs, STOPWORD_TEXT_FIELDS, tokenize_stopwords)


def text_match(docs: DataFrame, field: str = "country_txt", query: str | None = "Republic",
               mode: str = "match") -> DataFrame:
    """eventids of documents whose ``field`` matches ``query``.

    match: the field's tokens and the query's tokens share at least one.  term: the
    value equals the query exactly; summary has no exact form and never matches.
    """
    if field not in SEARCHABLE_FIELDS:
        raise ValueError(f"unknown search field {field!r}")
    if mode == "match":
        q = analyze(field, F.lit(query).cast("string"))
        hit = F.coalesce(F.arrays_overlap(analyze(field), q), F.lit(False))
    elif mode == "term":
        if field not in EXACT_FIELDS or query is None:
            hit = F.lit(False)
        else:
            hit = F.coalesce(F.col(field) == F.lit(query), F.lit(False))
    else:
        raise ValueError(f"unknown search mode {mode!r}")
    return docs.where(hit).select("eventid")


def normalized_requests(requests: DataFrame) -> DataFrame:
    field = F.lower(F.col("field"))
    mode = F.lower(F.col("mode"))
    return requests.select("request_id", field.alias("field"), mode.alias("mode"), "query")


def _query_tokens(field: Column, query: Column) -> Column:
    """Distinct query tokens under the analyzer of the request's field."""
    stop_analyzed = field.isin(STOPWORD_TEXT_FIELDS)
    return F.array_sort(F.array_distinct(
        F.when(stop_analyzed, tokenize_stopwords(query)).otherwise(tokenize(query))))


def value_counts(docs: DataFrame) -> DataFrame:
    """(field, value, documents, first_id) for every value of the exactly searchable fields.

    ``first_id`` is the smallest eventid that has the value.
    """
    entries = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in EXACT_FIELDS))
    return (docs.select("eventid", F.explode(entries).alias("v")).where("v.value is not null")
            .groupBy("v.field", "v.value").agg(rows_count().alias("documents"), F.min("eventid").alias("first_id")))


def value_tokens(values: DataFrame) -> DataFrame:
    """``values`` with the tokens of each value under its field's analyzer."""
    return values.withColumn("tokens", F.when(F.col("field").isin(STOPWORD_TEXT_FIELDS), tokenize_stopwords("value"))
                             .otherwise(tokenize("value")))


def _summary_hits(docs: DataFrame, search_tokens: DataFrame) -> DataFrame:
    """(search, hits): the summaries that have any token of each search.

    The summaries with a token are bits, 64 to a number, which are joined and counted together.
    """
    place = F.monotonically_increasing_id()
    words = (docs.where("summary is not null").select(place.alias("place"), analyze("summary").alias("tokens"))
             .select("place", F.explode("tokens").alias("token"))
             .join(search_tokens.select("token").distinct(), "token", "left_semi")
             .groupBy("token", F.shiftright("place", 6).alias("block"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")))
    return (words.repartition("block").join(search_tokens, "token")
            .groupBy("search", "block").agg(F.bit_or("bits").alias("bits"))
            .groupBy("search").agg(F.sum(F.bit_count("bits")).alias("hits")))


def search_hit_counts(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents matched by every search request, 0 included.

    Equal searches are run once.  Short fields are searched by their different values, each
    with its number of documents; summaries by sets of documents.
    """
    reqs = normalized_requests(requests)

    # Word searches by their distinct tokens.  A short digest stands for the tokens in shuffles.
    by_word = (reqs.where(F.col("field").isin(SEARCHABLE_FIELDS) & (F.col("mode") == "match"))
               .select("request_id", "field", _query_tokens(F.col("field"), F.col("query")).alias("tokens"))
               .where(F.size("tokens") > 0)
               .withColumn("search", F.unhex(F.sha2(F.to_json(F.struct("field", "tokens")), 256))))
    # Written, so that Spark knows how few they are.
    search_tokens = written(by_word.select("search", "field", F.explode("tokens").alias("token")).distinct(), "search_tokens")
    values = written(value_counts(docs), "search_values")

    # A value may have several of a search's tokens and counts once.
    value_hits = (value_tokens(values).select("field", "value", "documents", F.explode(F.array_distinct("tokens")).alias("token"))
                  .join(search_tokens, ["field", "token"])
                  .groupBy("search", "value").agg(F.first("documents").alias("documents"))
                  .groupBy("search").agg(F.sum("documents").alias("hits")))
    summary_hits = _summary_hits(docs, search_tokens.where("field = 'summary'").select("search", "token"))
    word_hits = by_word.select("request_id", "search").join(value_hits.unionByName(summary_hits), "search")

    exact = reqs.where((F.col("mode") == "term") & F.col("query").isNotNull()).withColumnRenamed("query", "value")
    exact_hits = exact.join(values, ["field", "value"]).select("request_id", F.col("documents").alias("hits"))

    found = word_hits.select("request_id", "hits").unionByName(exact_hits)
    return (requests.select("request_id").join(found, "request_id", "left")
            .select("request_id", F.coalesce("hits", F.lit(0).cast("long")).alias("hits")))


def summary_term_frequency(docs: DataFrame) -> DataFrame:
    """Per summary token: documents containing it and total occurrences.

    Each summary contributes its tokens (occurrences) and its distinct tokens
    (documents) in one exploded stream, aggregated in a single shuffle that
    combines map-side.
    """
    tokens = tokenize_stopwords(F.col("summary"))
    tagged = F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(0).alias("d"))),
        F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("term"), F.lit(1).alias("d"))))
    return (docs.where(F.col("summary").isNotNull())
            .select(F.explode(tagged).alias("t"))
            .groupBy(F.col("t.term").alias("term"))
            .agg(F.sum("t.d").cast("long").alias("docs"),
                 F.count_if(F.col("t.d") == 0).alias("occurrences")))


def document_token_counts(documents: DataFrame) -> DataFrame:
    """Per document: tokens without stop words, and distinct ones; no shuffle."""
    tokens = tokenize_stopwords(F.col("text"))
    return documents.select(
        "doc_id",
        F.size(tokens).cast("long").alias("tokens"),
        F.size(F.array_distinct(tokens)).cast("long").alias("distinct_tokens"),
    ).withColumns({
        "tokens": F.when(F.col("tokens") >= 0, F.col("tokens")),
        "distinct_tokens": F.when(F.col("distinct_tokens") >= 0, F.col("distinct_tokens")),
    })
