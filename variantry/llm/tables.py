"""Corpus tables and their schemas. Each table is stored as ``<name>.parquet`` in a shared directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Evaluation items that must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
