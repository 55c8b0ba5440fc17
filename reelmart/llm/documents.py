"""Shared helpers for document tables: reading, row keys, fold assignment and labelled sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, struct, xxhash64

from reelmart.llm.arrays import sanitized_text


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def row_identity_key() -> Column:
    """Build a join key shared only by duplicate rows, even if ``doc_id`` is null or not unique."""
    return struct("doc_id", xxhash64(sanitized_text()).alias("text_hash"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, by CRC-32 of ``doc_id``. Null IDs belong to no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by hash, returning ``draw, label, text``.

    ``draw`` is the hash of ``doc_id`` and gives the sample a deterministic order. Null labels and
    IDs are ignored. Duplicate IDs are collapsed to one row with the maximum label and text.
    """
    valid_labels_df = labels.select(
        "doc_id", (col(label_col).cast("double") > 0).alias("label")
    ).dropna()
    unique_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sample_df = (
        unique_labels_df.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    joined_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return joined_df.groupBy("draw", "label").agg(F.max("text").alias("text"))
