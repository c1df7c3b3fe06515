"""Jobs over the tables of web text: each takes the folder of the tables and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etalens.llm.class_model import score_texts
from etalens.llm.decontamination import find_leaks
from etalens.llm.jaccard_join import jaccard_components
from etalens.llm.language_id import identify_languages, train_language_field
from etalens.llm.lexical_search import search_documents
from etalens.llm.main_text import extract_main_text
from etalens.llm.packing import pack_documents
from etalens.llm.pseudonyms import pseudonym_key, pseudonymize
from etalens.llm.quality_rules import judge_quality
from etalens.llm.repeated_spans import remove_repeats
from etalens.llm.secret_scan import find_secrets, secret_digest
from etalens.llm.web_archive import read_captures, write_archives
from etalens.sources.files import read_table, run_dir


def _held_out(parts: int, rest: int) -> Column:
    """Rows set aside from training, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == rest, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out(5, 0))
    model = train_language_field(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model, ["doc_id", "held_out"])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by a 4-gram Jaccard similarity of 0.85 or more."""
    return jaccard_components(read_table(spark, data_dir, "documents"), n=4, percent=85)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document stands in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its retrieval score and overlaps."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report, from the archives, what each capture holds."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    captures = read_captures(spark, path)
    refers_to = F.regexp_extract("response.refers_to", r"^<urn:capture:(-?\d+):", 1)
    return captures.select(
        F.regexp_extract("metadata.fields", r"page-id: (-?\d+)", 1).cast("bigint").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.when(F.col("response.type") == "revisit", refers_to.cast("bigint")).alias("refers_to"),
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it passes the limits of its language and source."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, mailboxes, addresses and dates replaced."""
    return pseudonymize(read_table(spark, data_dir, "documents"), pseudonym_key(spark))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"), ["page_id", "url"])


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a class-based model of those not held out."""
    return score_texts(read_table(spark, data_dir, "documents").withColumn("held_out", _held_out(7, 2)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that stand elsewhere too."""
    return remove_repeats(read_table(spark, data_dir, "documents"), least=400)


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    return secret_digest(find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")))


def documents_like_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
