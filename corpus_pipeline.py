"""From raw documents to training tokens: filter, remove copies, mix sources, encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes the result of
every stage to the shared work folder and reads it back for the next, so a lost executor costs
the stage at hand only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentflow.llm.byte_bpe import decode, encode, vocabulary
from incidentflow.llm.exact_dedup import drop_copies
from incidentflow.llm.frames import bounded_batches, written
from incidentflow.llm.near_dedup import drop_near_duplicates
from incidentflow.llm.quality import keep_good
from incidentflow.llm.source_mix import draw_mix
from incidentflow.sources.tables import read_table


def quality_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    bounded_batches(spark)
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    bounded_batches(spark)
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs."""
    bounded_batches(spark)
    return drop_near_duplicates(docs, words=5, percent=80)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that the sources' words come to their weights; some come repeatedly."""
    return draw_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts, and decode them again to show that nothing is lost.

    Returns doc_id, source, n_tokens, ids and round_trip (whether the decoded bytes are the text's).
    """
    bounded_batches(spark)
    spec = vocabulary()
    # Written, so that encoding and decoding take turns in the same Python workers.
    coded = written(docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"), encode(F.col("text"), spec).alias("ids")),
                    "encoded_texts")
    return coded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids",
                        (decode(F.col("ids"), spec) == F.col("text").cast("binary")).alias("round_trip"))


STAGES = [("quality filter", quality_filter), ("exact dedup", exact_dedup), ("near dedup", near_dedup),
          ("source mix", source_mix), ("tokens", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
