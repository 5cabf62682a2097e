"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentflow.llm.byte_bpe import decode, encode, vocabulary
from incidentflow.llm.collocations import collocations
from incidentflow.llm.embedding_dedup import near_duplicate_vectors
from incidentflow.llm.exact_dedup import mark_copies
from incidentflow.llm.language_id import identify_languages
from incidentflow.llm.merkle import folded, manifest, path_digest, row_digest
from incidentflow.llm.near_dedup import near_duplicates
from incidentflow.llm.quality import score_quality
from incidentflow.llm.repeated_passages import remove_repeats
from incidentflow.llm.source_mix import mix_sources
from incidentflow.llm.url_filter import judge_urls
from incidentflow.llm.warc import read_captures, with_revisits, write_archive
from incidentflow.session import new_run_dir
from incidentflow.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 80 % of their two-word runs with another, over any chain of links."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2, percent=80)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    spec = vocabulary()
    coded = (read_table(spark, data_dir, "documents")
             .select("doc_id", encode(F.col("text"), spec).alias("ids"))
             .select("doc_id", "ids", decode(F.col("ids"), spec).alias("decoded")))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page is allowed or blocked by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return mark_copies(read_table(spark, data_dir, "documents"))


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier."""
    return (remove_repeats(read_table(spark, data_dir, "documents"), length=100)
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label linked by a cosine of 0.98 or more, over any chain of links."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least=0.98)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix by source weights takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learnt from the labelled good ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest language of each document by code length."""
    return identify_languages(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All crawled pages written to WARC files and read back from them.

    A null page counts as empty.  Rows that repeat a page_id are returned once.
    """
    page = F.concat(F.lit("urn:page:"), F.col("page_id"))
    captures = with_revisits(read_table(spark, data_dir, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")), "page_id")
    archive = new_run_dir(spark, "warc")
    write_archive(captures.withColumns({"record_id": F.coalesce(page, F.lit("urn:page:")),
                                        "refers_to": F.concat(F.lit("urn:page:"), F.col("refers_to"))}), archive)

    def page_of(record: str) -> F.Column:
        return F.substring_index(record, ":", -1).try_cast("long")

    return (read_captures(spark, archive).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").alias("refers_to"), "intact").dropDuplicates(["page_id"]))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for each document, and what it says of a copy with changed texts.

    The copy has A-Z in lower case wherever the checksum of the doc_id is a multiple of three,
    so documents with such letters fail there and all others verify.
    """
    docs = read_table(spark, data_dir, "documents")

    def leaf(text: F.Column) -> F.Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("group"), leaf(F.col("text")).alias("digest"),
                       F.when(changed, leaf(F.translate("text", capitals, capitals.lower()))).alias("claimed"))
    proven = manifest(rows).withColumn("folded_root", folded(F.coalesce("claimed", "leaf"), F.col("path")))
    return proven.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"), limit=2000)
