"""Erase the channels on a takedown list, and their videos, from staging and the mart."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, get_json_object, lit

from reelmart.functions.expressions import total
from reelmart.operators.joins import anti_join, semi_join, union_by_name
from reelmart.plans.mart import create_tables
from reelmart.session import run_concurrently
from reelmart.sources.inputs import Inputs
from reelmart.sources.older_mart import OlderMart
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Mart, Staging, Streams

# JSON paths to the video and channel ids in a quarantined row or item.
_RECORD_ID_JSON_PATHS = {
    "video_id": ("$.video_id", "$.id.videoId", "$.id"),
    "channel_id": ("$.channel_id", "$.snippet.channelId", "$.id"),
}
# The report lists mart tables under the names of the inputs they are migrated from.
_REPORTED_TABLE_NAMES = {
    "dim_channel": "prior_channels",
    "fact_channel_stat": "prior_channel_stats",
    "dim_video": "stored_videos",
    "fact_video_stat": "stored_video_stats",
    "dim_video_query": "stored_video_topics",
}


def erase(
    channels: DataFrame,
    staging: Staging,
    mart: Mart,
    given: Mapping[Table, DataFrame] | None = None,
) -> list[str]:
    """Delete the distinct ``channels``, and any video that ever referenced one, from every table.

    This includes quarantine, history and streaming tables stored with the mart; dates, languages
    and topics are kept. A table that does not exist yet is created from its filtered ``given``
    rows, so it never contains erased data. The library does not delete files, so this returns the
    directories of the other tables' superseded versions, which the caller must remove.

    The ids to delete are written to the mart's erasure log first. This preserves the mapping from
    channels to videos after the source rows are deleted, so an interrupted erasure can be rerun.
    """
    staging_inputs = Inputs(staging.spark, staging.folder)
    initial_rows = dict(given or {})
    if all(staging_inputs.has(table.name) for table in staging.staged_tables):
        initial_rows |= zip(staging.staged_tables, staging_inputs.staged)
    initial_rows = {
        table: df for table, df in initial_rows.items() if not table.exists()
    }

    def read_rows(table: Table) -> DataFrame:
        return initial_rows[table] if table in initial_rows else table.read()

    video_rows = union_by_name(
        read_rows(table) for table in (staging.videos, mart.video_facts)
    )
    video_ids = semi_join(video_rows, channels, ["channel_id"]).select("video_id")
    video_ids = video_ids.union(_get_logged_ids(mart, "video_id")).distinct()
    ids_to_erase = {"channel_id": channels, "video_id": video_ids}
    deletion_counts = union_by_name(
        _count_rows_per_id(
            table, read_rows(table), ids_to_erase[id_column], "rows_deleted"
        )
        for table, id_column in _get_audited_tables(staging, mart).items()
    )
    mart.erasures.append(
        mart.erasures.missing(deletion_counts, ["table_name", "entity_id"])
    )
    ids_to_erase["video_id"] = _get_logged_ids(mart, "video_id")

    def drop_erased_rows(df: DataFrame) -> DataFrame:
        for id_column, ids in ids_to_erase.items():
            if (id_expr := _build_id_filter(df, id_column)) is not None:
                df = anti_join(df.withColumn("_id", id_expr), ids.toDF("_id"), ["_id"])
        return df

    def erase_from_table(table: Table) -> None:
        if table in initial_rows:
            table.create(drop_erased_rows(initial_rows[table]))
        elif {"record", *ids_to_erase} & {*table.schema.names}:
            table.rewrite(drop_erased_rows)

    tables = (*staging.tables, *mart.tables, *Streams(mart.spark, mart.folder).tables)
    run_concurrently(
        mart.spark, *(partial(erase_from_table, table) for table in tables)
    )
    return [folder for table in tables for folder in table.superseded()]


def erase_channels(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Write staging and the legacy mart without the takedown channels, and return an audit report.

    A video is erased if any of its staged rows or facts references such a channel. Both staging and
    the mart are written to ``mart_dir``. For each table, the report has one row per id with deleted
    rows, whose ``rows_left`` must be 0, and a totals row with a null id.
    """
    legacy_inputs = OlderMart(spark, data_dir)
    mart = Mart(spark, mart_dir)
    staging = Staging(spark, mart.folder)
    audited_tables = _get_audited_tables(staging, mart)
    initial_rows = dict(zip(staging.staged_tables, legacy_inputs.staged))
    initial_rows |= {
        table: legacy_inputs.prior(table)
        for table in mart.star
        if table in audited_tables
    }
    run_concurrently(
        spark,
        partial(
            create_tables,
            mart,
            legacy_inputs,
            [mart.dates, mart.languages, mart.topics],
        ),
        partial(erase, legacy_inputs.takedown_channels, staging, mart, initial_rows),
    )

    erasure_log = mart.erasures.read()
    join_keys = ["table_name", "entity_id"]
    remaining_counts = union_by_name(
        _count_rows_per_id(
            table, table.read(), _get_logged_ids(mart, id_column), "rows_left"
        )
        for table, id_column in audited_tables.items()
    )
    counts_per_id = erasure_log.join(remaining_counts, join_keys, "left").select(
        *join_keys, "rows_deleted", "rows_left"
    )

    def get_table_totals(table: Table) -> DataFrame:
        rows_deleted = (
            erasure_log.filter(col("table_name") == table.name)
            .agg(total("rows_deleted"))
            .scalar()
        )
        totals = table.read().agg(count("*").alias("rows_left"))
        return totals.withColumns(
            {"table_name": lit(table.name), "rows_deleted": rows_deleted}
        )

    report = union_by_name(
        [counts_per_id.fillna({"rows_left": 0}), *map(get_table_totals, audited_tables)]
    )
    return report.replace(_REPORTED_TABLE_NAMES, subset="table_name")


def _get_audited_tables(staging: Staging, mart: Mart) -> dict[Table, str]:
    """Map each table whose deletions are logged to its entity id column."""
    channel_tables = (staging.channels, mart.channels, mart.channel_facts)
    video_tables = (
        staging.videos,
        staging.pairs,
        mart.videos,
        mart.video_facts,
        mart.bridge,
    )
    return dict.fromkeys(channel_tables, "channel_id") | dict.fromkeys(
        video_tables, "video_id"
    )


def _get_logged_ids(mart: Mart, id_column: str) -> DataFrame:
    entries = mart.erasures.read().filter(col("id_column") == id_column)
    return entries.select(col("entity_id").alias(id_column)).distinct()


def _count_rows_per_id(
    table: Table, df: DataFrame, ids: DataFrame, count_column: str
) -> DataFrame:
    [id_column] = ids.columns
    grouped = semi_join(df, ids, [id_column]).groupBy(col(id_column).alias("entity_id"))
    counts = grouped.agg(count("*").alias(count_column))
    return counts.withColumns(
        {"table_name": lit(table.name), "id_column": lit(id_column)}
    )


def _build_id_filter(df: DataFrame, id_column: str) -> Column | None:
    if id_column in df.columns:
        return col(id_column)
    if "record" in df.columns:
        return coalesce(
            *(
                get_json_object("record", path)
                for path in _RECORD_ID_JSON_PATHS[id_column]
            )
        )
    return None
