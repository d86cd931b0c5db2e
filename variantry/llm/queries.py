"""Queries that take ``(spark, tables_dir)`` and run a corpus operator on a full table with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantry.llm.decontamination import flag_contamination
from variantry.llm.html_extraction import extract_main_text, train_block_classifier
from variantry.llm.labelled_pages import generate_training_pages
from variantry.llm.line_dedup import remove_repeated_lines
from variantry.llm.packing import pack_documents
from variantry.llm.quality_classifier import QualityModel, is_held_out, train_classifier
from variantry.llm.quality_rules import evaluate_quality
from variantry.llm.rows import utf8_bytes
from variantry.llm.simhash import group_near_duplicates
from variantry.llm.spans import total_span_length
from variantry.llm.suffix_dedup import remove_repeated_bytes
from variantry.llm.tables import read_table
from variantry.llm.url_filters import UrlFilterRule, filter_urls
from variantry.llm.warc import read_pages, write_archives
from variantry.scaling.scratch import new_scratch_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_QUALITY_SCORE = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
URL_RULES = (
    UrlFilterRule("block", "net", "/"),
    UrlFilterRule("allow", "example.net", "/en/"),
    UrlFilterRule("block", "example.com", "/de/"),
    UrlFilterRule("allow", "org", "/fr/"),
)


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's basic text counts and whether it passes the weighted quality rules."""
    return evaluate_quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def warc_round_trip(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read the records back through the index, and return payload sizes and digests."""
    archive_dir = output_dir or new_scratch_path(spark, "warc")
    index = write_archives(read_table(spark, tables_dir, "pages"), archive_dir)
    return read_pages(index, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove duplicate spans of 200 bytes or more; return per-document counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, tables_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        F.length(utf8_bytes()).cast("long").alias("n_bytes"),
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document chunk in training sequences of at most 2048 tokens."""
    return pack_with_checksums(read_table(spark, tables_dir, "documents")).drop("ids")


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and minimum word edit distance."""
    flagged = flag_contamination(
        read_table(spark, tables_dir, "documents"),
        read_table(spark, tables_dir, "benchmark"),
    )
    return flagged.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_min(leaks.distance) AS min_distance",
    )


def html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        read_table(spark, tables_dir, "pages"),
        train_block_classifier(generate_training_pages(spark)),
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored = train_quality_model(docs, tables_dir).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def url_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, with the matching rule and host reputation scores."""
    classified = filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and return each document's text and removed line count."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "text", "n_removed_lines"
    )


def train_quality_model(docs: DataFrame, tables_dir: str) -> QualityModel:
    """Train a classifier on the ``docs`` whose labels are not held out."""
    return train_classifier(
        docs, read_table(docs.sparkSession, tables_dir, "labels").filter(~is_held_out())
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and add a checksum of each chunk's token IDs. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, END_OF_DOCUMENT).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "context_size",
        "step_id",
        "ids",
    )
