"""Streaming sources for landed responses, and helpers for running ``availableNow`` queries."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from reelmart.sources.files import count_files, glob_paths
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import ResponseKind
from reelmart.sources.table import KeyedTable, Table

NUM_MICRO_BATCHES = 3
# Limits how many files are reprocessed after a failure, regardless of backlog size.
_MAX_FILES_PER_TRIGGER = 4_000
# By default Spark ignores new files that are over a week older than the latest file it has read.
_MAX_FILE_AGE = "36500d"
_NUM_SALT_BUCKETS = 1_024


def response_stream(
    inputs: Inputs, kind: ResponseKind, folder: str, arrivals: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Stream landed responses of one kind, aiming for at least ``arrivals`` backlog micro-batches.

    A landing directory is read in place, and new files become later micro-batches. A single file
    cannot span micro-batches, so it is first split into files under ``folder``, in row order.
    """
    read_options = inputs.location(kind.table)
    if inputs.is_single_file(kind.table):
        split_path = _split_into_files_once(
            inputs.responses(kind), f"{folder}/arrivals/{kind.table}", arrivals
        )
        read_options = {"path": split_path, "format": "parquet"}
    num_files = count_files(inputs.spark, read_options["path"])
    files_per_trigger = min(
        math.ceil(num_files / arrivals) or 1, _MAX_FILES_PER_TRIGGER
    )
    return inputs.spark.readStream.load(
        schema=kind.schema,
        maxFilesPerTrigger=files_per_trigger,
        maxFileAge=_MAX_FILE_AGE,
        **read_options,
    )


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key`` and ``fetched_at``. There is no watermark, so state never expires."""
    # Streaming deduplication happens only after the shuffle, so a salted first pass spreads hot
    # keys across tasks. The salt affects where a duplicate is dropped, never which rows remain.
    salted_df = stream_df.withColumn("salt", spark_partition_id() % _NUM_SALT_BUCKETS)
    partially_deduped_df = salted_df.dropDuplicates([*key, "fetched_at", "salt"]).drop(
        "salt"
    )
    return partially_deduped_df.dropDuplicates([*key, "fetched_at"])


def update_dedup_state(
    state_table: Table, df: DataFrame, key: Sequence[str], period_col: str
) -> DataFrame:
    """Append unseen rows to ``state_table`` and return all its rows for the periods in ``df``.

    ``df`` must already be distinct. A redelivery has the same integer ``period_col`` value as its
    original, so files for other periods are skipped. Periods are calendar intervals, which bounds
    the number of values collected to the driver.
    """
    period_filter = col(period_col).isin(df.agg(collect_set(period_col)).first()[0])
    state_table.append(state_table.missing(df, key, period_filter))
    return state_table.read().filter(period_filter)


def run_available_now(writer: DataStreamWriter, folder: str, job_name: str) -> None:
    """Process all available data not yet read by ``job_name``, checkpointing under ``folder``."""
    writer = writer.option("checkpointLocation", f"{folder}/progress/{job_name}")
    writer.trigger(availableNow=True).start().awaitTermination()


def for_each_micro_batch(
    stream_df: DataFrame,
    load_fn: Callable[[DataFrame], None],
    folder: str,
    job_name: str,
) -> list[int]:
    """Call ``load_fn`` on each unprocessed micro-batch and return the micro-batch IDs.

    Processing is at-least-once: after a failure, ``load_fn`` receives the same micro-batch again.
    """
    micro_batch_ids = []

    def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        load_fn(micro_batch_df)
        micro_batch_ids.append(micro_batch_id)

    run_available_now(
        stream_df.writeStream.foreachBatch(process_micro_batch), folder, job_name
    )
    return micro_batch_ids


def upsert_streaming_aggregate(
    agg_df: DataFrame, table: KeyedTable, folder: str
) -> None:
    """Sync ``table`` with a streaming aggregate by upserting the rows each micro-batch updates."""
    writer = agg_df.writeStream.outputMode("update")
    run_available_now(
        writer.foreachBatch(lambda updates_df, _: table.upsert(updates_df)),
        folder,
        table.name,
    )


def _split_into_files_once(df: DataFrame, folder: str, num_splits: int) -> str:
    spark = df.sparkSession
    success_markers = glob_paths(spark, folder, "*/_SUCCESS")
    if not success_markers:
        attempt_path = f"{folder}/{len(glob_paths(spark, folder, '*'))}"
        rows_per_file = math.ceil(
            df.count() / (num_splits * max(df.rdd.getNumPartitions(), 1))
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(attempt_path)
        success_markers = glob_paths(spark, folder, "*/_SUCCESS")
    return success_markers[0].removesuffix("/_SUCCESS")
