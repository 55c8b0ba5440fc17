"""Jobs that run the operators on input tables. Each takes a SparkSession and the data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from reelmart.llm import (
    credentials,
    mixing,
    packing,
    quality,
    retrieval,
    simhash,
    toxicity,
    warc,
)
from reelmart.llm.documents import in_fold, read_table
from reelmart.llm.text_scores import score_texts
from reelmart.llm.tokenizing import tokenize_into_pieces
from reelmart.session import new_scratch_path, ensure_min_partitions

_BASE_SECRET_KINDS = ("assign", "access", "hex")
_TOXICITY_TEST_FOLD = (0, 5)
# Pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
_CAPTURED_AT = datetime(2024, 1, 1, tzinfo=UTC)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans as ``kind:start:end``, without exposing their values.

    Spans of assignments, access keys and hex strings are also counted and hashed so that scans can
    be compared. ``n_credentials`` counts the secrets linked to an identifier or endpoint.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    credential_ids = array_distinct(array_compact("secrets.credential"))
    return credentials.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*_BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        size(credential_ids).cast("bigint").alias("n_credentials"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.resample_documents(docs, mixing.compute_sampling_rates(docs))


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to Zstandard WARC files, then read them back and return the record index.

    A revisit record reports the page that it refers to and the size of that page's payload.
    """
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir, _CAPTURED_AT)
    records_df = warc.build_record_index(warc.read_archives(spark, archive_dir))
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces_df = tokenize_into_pieces(_read_documents(spark, data_dir))
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's code length under a context tree trained on six of seven folds."""
    return score_texts(_read_documents(spark, data_dir), is_training=~in_fold(2, 7))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate cluster."""
    clusters_df = simhash.cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, toxicity_labels(spark, data_dir))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        in_fold(*_TOXICITY_TEST_FOLD).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity training labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(*_TOXICITY_TEST_FOLD))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and tree model."""
    docs = _read_documents(spark, data_dir)
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored_df = quality.with_quality(docs, model).select("doc_id", "quality.*")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, find the top 20 other vectors by quantized inner product."""
    vectors_df = retrieval.quantize_embeddings(
        read_table(spark, data_dir, "embeddings")
    )
    return retrieval.top_inner_products(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, count=20
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
