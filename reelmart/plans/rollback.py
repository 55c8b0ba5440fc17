"""Roll back one batch from staging and the mart, so the next occurrence of a key becomes its first.

The batch's rows are deleted from the mart, then the other batches' rows for the affected videos and
channels are reloaded. The rows to delete are derived from staging alone, which is rewritten last, so
an interrupted rollback can be completed by rerunning it.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    when,
)

from reelmart.functions.times import utc_day
from reelmart.operators.constraints import filter_valid_rows
from reelmart.operators.joins import (
    anti_join,
    lookup_join,
    lookup_join_null_safe,
    bloom_prefilter,
    semi_join,
    union_by_name,
)
from reelmart.plans.admission import build_channel_candidates, build_video_candidates
from reelmart.plans.mart import create_tables, load_mart
from reelmart.plans.staging import bootstrap_staging
from reelmart.rules import CHANNEL_FACT_RULES
from reelmart.schemas import LANGUAGE_COLUMN
from reelmart.session import materialize, run_concurrently
from reelmart.settings import DEFAULT_LOAD_DATE
from reelmart.sources.inputs import Inputs
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Mart, Staged, Staging, collect_batch_ids


def roll_back_batch(
    staging: Staging,
    mart: Mart,
    batch_id: int,
    load_date: date,
    prior: Inputs | None = None,
) -> None:
    """Remove a batch from staging and the mart as if it was never staged, preserving remaining keys.

    ``prior`` must be the inputs the mart was initialized from, if any: its rows are retained and its
    channels' text is restored. Facts reloaded from another batch are stamped with ``load_date``. The
    run log is not modified, so that a catch-up load does not reload a logged batch.
    """
    bootstrap_staging(staging)
    if all(df.isEmpty() for df in staging.read([batch_id])):
        return
    rollback = _Rollback(staging.read(), mart, batch_id, prior)
    rollback.forget_rows()
    load_mart(mart, rollback.rows_to_offer_again(), load_date, many_runs=True)
    rollback.forget_members()
    batch_tables = (*staging.staged_tables, staging.hits)
    run_concurrently(
        mart.spark,
        *(partial(table.rewrite, rollback.without_run) for table in batch_tables),
    )


def roll_back_run(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
    batch_id: int | None = None,
) -> DataFrame:
    """Load all staged data, then roll back one batch, by default the first not in the run log.

    ``mart_dir`` holds both staging and the mart. Returns the remaining channels, videos and pairs,
    with their title and first-seen subscriber or view count. Prior counts are omitted.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    staging = Staging(spark, mart.folder)
    copy_tasks = (
        partial(Table.create, *args)
        for args in zip(staging.staged_tables, inputs.staged)
    )
    run_concurrently(spark, partial(create_tables, mart, inputs), *copy_tasks)
    load_mart(mart, staging.read(), load_date, many_runs=True)
    if batch_id is None:
        staged_batch_ids = collect_batch_ids(
            union_by_name(df.select("batch_id") for df in inputs.staged)
        )
        batch_id = min(
            {*staged_batch_ids} - {*collect_batch_ids(inputs.run_log)}, default=None
        )
    if batch_id is not None:
        roll_back_batch(staging, mart, batch_id, load_date, inputs)

    def summarize_entity(
        entity: str, dimension: Table, facts: DataFrame, value_column: str
    ) -> DataFrame:
        return (
            dimension.read()
            .join(facts, f"{entity}_id", "left")
            .select(
                lit(entity).alias("entity"),
                col(f"{entity}_id").alias("entity_id"),
                col(f"{entity}_title").alias("title"),
                col(value_column).alias("fact_value"),
            )
        )

    prior_fact_ids = inputs.prior_channel_facts.select("channel_id").distinct()
    channel_facts = anti_join(mart.channel_facts.read(), prior_fact_ids, ["channel_id"])
    pairs = lookup_join(mart.bridge.read(), mart.topics.read(), ["query_id"])
    return union_by_name(
        [
            pairs.selectExpr("'pair' AS entity", "video_id AS entity_id", "query_text"),
            summarize_entity(
                "channel", mart.channels, channel_facts, "subscriber_count"
            ),
            summarize_entity(
                "video", mart.videos, mart.video_facts.read(), "viewcount"
            ),
        ]
    )


class _Rollback:
    """Identifies the mart rows affected by one batch and provides the steps to revert them."""

    def __init__(
        self, staged: Staged, mart: Mart, batch_id: int, prior: Inputs | None
    ) -> None:
        self._staged = staged
        self._mart = mart
        self._batch_id = batch_id
        self._prior = prior
        batch = staged.of_batches([batch_id])
        channel_ids = materialize(batch.channels.select("channel_id").distinct())
        channels = _materialize_rows_for_ids(staged.channels, channel_ids)
        valid_channels = build_channel_candidates(mart, channels).admitted()
        valid_channel_facts = filter_valid_rows(channels, CHANNEL_FACT_RULES)
        self._channels, self._channel_facts = run_concurrently(
            mart.spark,
            partial(self._standing, valid_channels, "channel_id", mart.channels),
            partial(
                self._standing, valid_channel_facts, "channel_id", mart.channel_facts
            ),
        )
        orphaned_videos = semi_join(
            staged.videos, self._channels.filter("goes"), ["channel_id"]
        )
        affected_rows = union_by_name([batch.videos, batch.pairs, orphaned_videos])
        self._video_ids = materialize(affected_rows.select("video_id").distinct())
        videos, pairs = run_concurrently(
            mart.spark,
            partial(_materialize_rows_for_ids, staged.videos, self._video_ids),
            partial(_materialize_rows_for_ids, staged.pairs, self._video_ids),
        )
        valid_videos = build_video_candidates(mart, videos).admitted()
        self._videos = self._standing(valid_videos, "video_id", mart.videos)
        self._concerned = Staged(videos, channels, pairs)

    def without_run(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~col("batch_id").eqNullSafe(self._batch_id))

    def forget_rows(self) -> None:
        """Delete the rows loaded from this batch, and rows whose parent was staged only by it."""
        mart = self._mart
        video_key = ["video_id"]
        channel_key = ["channel_id"]
        updated_channels = self._channels.filter("is_last")
        deleted_channels = self._channels.filter("goes")

        def revert_channels(rows: DataFrame) -> DataFrame:
            restored = semi_join(
                self._inherited(mart.channels), updated_channels, channel_key
            )
            return union_by_name(
                [anti_join(rows, updated_channels, channel_key), restored]
            )

        def revert_videos(rows: DataFrame) -> DataFrame:
            return anti_join(rows, self._videos.filter("is_first"), video_key)

        def revert_pairs(rows: DataFrame) -> DataFrame:
            return anti_join(
                self.without_run(rows), self._videos.filter("goes"), video_key
            )

        def revert_video_facts(rows: DataFrame) -> DataFrame:
            retained = anti_join(
                revert_pairs(rows.dropna(subset="batch_id")),
                deleted_channels,
                channel_key,
            )
            return union_by_name([rows.filter(isnull("batch_id")), retained])

        def revert_channel_facts(rows: DataFrame) -> DataFrame:
            affected_ids = union_by_name(
                [self._channel_facts.filter("is_first"), deleted_channels]
            ).select(channel_key)
            prior_ids = self._inherited(mart.channel_facts).select(channel_key)
            return anti_join(rows, affected_ids.subtract(prior_ids), channel_key)

        def revert_rejects(rows: DataFrame) -> DataFrame:
            # These videos' facts are reloaded, and may now be rejected for a different missing parent.
            is_fact = col("target_table") == mart.video_facts.name
            video_id = get_json_object("record", "$.video_id")
            fact_video_id = when(is_fact & isnotnull("batch_id"), video_id)
            remaining = self.without_run(rows).withColumn("video_id", fact_video_id)
            return anti_join(remaining, self._video_ids, video_key)

        transforms = {
            mart.channels: revert_channels,
            mart.videos: revert_videos,
            mart.bridge: revert_pairs,
            mart.video_facts: revert_video_facts,
            mart.channel_facts: revert_channel_facts,
            mart.video_snapshots: self.without_run,
            mart.rejects: revert_rejects,
        }
        run_concurrently(
            mart.spark, *(partial(Table.rewrite, *args) for args in transforms.items())
        )

    def rows_to_offer_again(self) -> Staged:
        return Staged(*map(self.without_run, self._concerned))

    def forget_members(self) -> None:
        """Delete unreferenced languages, topics and dates that were staged only by this batch."""
        mart, staged = self._mart, self._staged
        full_date = utc_day("published_at").alias("full_date")
        video_dates, channel_dates = (
            df.select("batch_id", full_date) for df in staged[:2]
        )

        def prune_dimension(
            table: Table, candidates: DataFrame, natural_key: str, *child_tables: Table
        ) -> DataFrame:
            surrogate_key = table.schema.names[:1]
            existing = table.read()
            batch_only = self._standing(candidates, natural_key, table).filter("goes")
            to_delete = lookup_join_null_safe(
                existing, batch_only.select(natural_key), natural_key, "left_semi"
            )
            for child in child_tables:
                to_delete = anti_join(
                    to_delete,
                    child.read().select(surrogate_key).distinct(),
                    surrogate_key,
                )
            return anti_join(existing, to_delete, surrogate_key)

        def prune_dates() -> DataFrame:
            fact_tables = (mart.video_facts, mart.channel_facts)
            retained = prune_dimension(
                mart.dates, video_dates.union(channel_dates), "full_date", *fact_tables
            )
            channel_date_flags = self._standing(channel_dates, "full_date", mart.dates)
            origin = when(col("goes"), "videos").otherwise(col("origin"))
            return lookup_join(
                retained, channel_date_flags, ["full_date"], "left"
            ).withColumn("origin", origin)

        prune_languages = partial(
            prune_dimension, mart.languages, staged.videos, LANGUAGE_COLUMN, mart.videos
        )
        prune_topics = partial(
            prune_dimension, mart.topics, staged.pairs, "query_text", mart.bridge
        )
        run_concurrently(
            mart.spark,
            lambda: mart.languages.replace(prune_languages()),
            lambda: mart.topics.replace(prune_topics()),
            lambda: mart.dates.replace(prune_dates()),
        )

    def _inherited(self, table: Table) -> DataFrame:
        return self._prior.prior(table) if self._prior else table.read().limit(0)

    def _standing(self, candidates: DataFrame, key: str, table: Table) -> DataFrame:
        """Return the keys this batch supplied first (``is_first``) or last (``is_last``).

        The prior table precedes all batches. ``goes`` is true when both flags are set, meaning the
        key exists only in this batch and is deleted with it.
        """

        def is_target_batch(batch_id: Column) -> Column:
            return batch_id.eqNullSafe(self._batch_id)

        rows = union_by_name(
            [candidates.select(key, "batch_id"), self._inherited(table).select(key)]
        )
        is_first = every(isnotnull("batch_id")) & is_target_batch(F.min("batch_id"))
        first_last_flags = rows.groupBy(key).agg(
            is_first.alias("is_first"),
            is_target_batch(F.max("batch_id")).alias("is_last"),
        )
        key_flags = first_last_flags.withColumn(
            "goes", col("is_first") & col("is_last")
        )
        return materialize(key_flags.filter("is_first OR is_last"))


def _materialize_rows_for_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Materialize the staged rows matching ``ids`` across all batches, for reuse by later steps."""
    return materialize(
        semi_join(bloom_prefilter(rows, ids, ids.columns), ids, ids.columns)
    )
