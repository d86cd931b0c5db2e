"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last returns the retained rows with their input columns.
See each stage's operator for how it handles null ids, duplicate rows and extra columns. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantry.llm import queries
from variantry.llm.decontamination import flag_contamination
from variantry.llm.line_dedup import remove_repeated_lines
from variantry.llm.rows import enrich_rows, row_key, apply_preserving_columns
from variantry.llm.simhash import drop_near_duplicates
from variantry.llm.tables import read_table
from variantry.scaling.batches import small_batches
from variantry.scaling.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null text is scored as empty; if there are no labels, all rows are kept."""
    model = queries.train_quality_model(docs, sf_dir)

    def filter_by_quality(df: DataFrame) -> DataFrame:
        rejected_keys = (
            model.score(df)
            .filter(F.col("score") < queries.MIN_QUALITY_SCORE)
            .select(row_key())
            .distinct()
        )
        return enrich_rows(
            df, rejected_keys, lambda match: {"rejected": match.isNotNull()}
        ).filter("NOT rejected")

    # Score eagerly, since the caller's action would send the texts to Python in batches of 10,000.
    with small_batches(spark):
        return apply_preserving_columns(docs, filter_by_quality)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, drop documents that become blank as a result, and update ``n_chars``.

    The first occurrence of each window is kept. Text that was already null or blank is left unchanged.
    """
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    deduped_df = apply_preserving_columns(
        docs, lambda df: remove_repeated_lines(df).filter(should_keep)
    )
    return deduped_df.withColumn("n_chars", F.zeroifnull(F.length("text")).cast("long"))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Null and blank texts form one group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: flag_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed document piece, with its token ids. Null or empty text encodes to one EOS token."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
