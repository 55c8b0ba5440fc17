"""Validate staged rows against each mart table's constraints and quarantine the rejects."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    every,
    forall,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from reelmart import rules
from reelmart.operators.constraints import (
    NO_PARENT,
    ParentTables,
    Rule,
    satisfies_all_rules,
    filter_valid_rows,
    filter_invalid_rows,
)
from reelmart.operators.joins import hint_shuffle_join, union_by_name
from reelmart.operators.picking import first_per_key
from reelmart.schemas import (
    CHANNEL_COUNT_COLUMNS,
    CHANNEL_TEXT_COLUMNS,
    LANGUAGE_COLUMN,
    STAGING_ORDER,
    VIDEO_COUNT_COLUMNS,
)
from reelmart.session import materialize, run_concurrently
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Mart, Staged

REJECT_KEY = ("target_table", "record")

_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
}


@dataclass(frozen=True)
class LoadCandidates:
    """Candidate rows for one target table. Each row either passes validation or is rejected."""

    target: Table
    rows: DataFrame
    rules: Sequence[Rule] = ()
    parents: ParentTables = field(default_factory=dict)

    def admitted(self) -> DataFrame:
        return filter_valid_rows(self.rows, self.rules, self.parents)

    def one_per(self, key: str, deduplicate: Callable[..., DataFrame]) -> DataFrame:
        """Return one valid row per key, selected by ``deduplicate`` in staging order.

        Rows with the same foreign keys pass or fail the parent lookup together, so they are
        deduplicated before it.
        """
        grain = list(dict.fromkeys([key, *self.parents]))
        deduplicated = deduplicate(
            filter_valid_rows(self.rows, self.rules), grain, STAGING_ORDER
        )
        valid_rows = filter_valid_rows(deduplicated, (), self.parents)
        return (
            valid_rows
            if grain == [key]
            else deduplicate(valid_rows, [key], STAGING_ORDER)
        )

    def refused(self) -> DataFrame:
        """Return the rejected rows as JSON records with their rejection reasons."""
        return as_rejects(
            self.target, filter_invalid_rows(self.rows, self.rules, self.parents)
        )


def as_rejects(target: Table, rows: DataFrame) -> DataFrame:
    """Convert rows with a ``reasons`` column to the quarantine schema."""
    batch_id = col("batch_id") if "batch_id" in rows.columns else lit(None)
    record = struct(*(name for name in rows.columns if name != "reasons"))
    return rows.select(
        lit(target.name).alias("target_table"),
        batch_id.cast("bigint").alias("batch_id"),
        "reasons",
        to_json(record, _RECORD_JSON_OPTIONS).alias("record"),
    )


def deduplicate_pairs(staged_pairs: DataFrame) -> DataFrame:
    """Return each distinct topic-video pair with its earliest ``batch_id``."""
    # A null batch_id is treated as older than any run.
    first_batch_id = when(every(isnotnull("batch_id")), F.min("batch_id")).alias(
        "batch_id"
    )
    return staged_pairs.groupBy("query_text", "video_id").agg(first_batch_id)


def deduplicate_staged(staged: Staged) -> Staged:
    """Keep the first staged row for each combination of foreign keys and validation results.

    The result references the same dimension members and parents as the full input, and yields the
    same pairs and first-seen facts. Descriptions and tags are not retained, so it must not be used
    as the source of text attributes or rejected rows.
    """

    def keep_first(
        rows: DataFrame,
        key_cols: list[str],
        value_cols: list[str],
        *rule_sets: Sequence[Rule],
    ) -> DataFrame:
        validity_flags = {
            f"_fits_{index}": satisfies_all_rules(rule_set)
            for index, rule_set in enumerate(rule_sets)
        }
        grain = [*key_cols, *validity_flags]
        columns = [*STAGING_ORDER, *value_cols]
        first_rows = first_per_key(
            rows.withColumns(validity_flags), grain, STAGING_ORDER, columns
        )
        return union_by_name(
            [rows.limit(0), materialize(first_rows.drop(*validity_flags))]
        )

    # List the count columns first so they break staging-order ties as they do in the fact loads.
    def deduplicate_videos() -> DataFrame:
        key_cols = ["video_id", "channel_id", LANGUAGE_COLUMN, "published_at"]
        value_cols = [*VIDEO_COUNT_COLUMNS, "video_title", "video_duration"]
        return keep_first(
            staged.videos,
            key_cols,
            value_cols,
            rules.VIDEO_RULES,
            rules.VIDEO_FACT_RULES,
        )

    def deduplicate_channels() -> DataFrame:
        key_cols = ["channel_id", "published_at"]
        value_cols = [*CHANNEL_COUNT_COLUMNS, "channel_title"]
        rule_sets = (rules.CHANNEL_RULES, rules.CHANNEL_FACT_RULES)
        return keep_first(staged.channels, key_cols, value_cols, *rule_sets)

    def materialize_pairs() -> DataFrame:
        return materialize(deduplicate_pairs(staged.pairs))

    return Staged(
        *run_concurrently(
            staged.videos.sparkSession,
            deduplicate_videos,
            deduplicate_channels,
            materialize_pairs,
        )
    )


def resolve_parents(mart: Mart, staged: Staged) -> ParentTables:
    """Return the staged video and channel ids that will exist in the dimensions after the load.

    Each dimension is scanned once per load, and the result is bounded by the size of the load.
    ``is_new`` flags the parents that are not in their dimension yet.
    """

    def resolve(
        candidates: LoadCandidates, key: str, child_rows: DataFrame
    ) -> DataFrame:
        candidate_keys = candidates.rows.select(
            key, satisfies_all_rules(candidates.rules).alias("is_admitted")
        )
        referenced_keys = union_by_name(
            [candidate_keys, child_rows.select(key)]
        ).withColumn("is_named", lit(True))
        # Follow join semantics: a null id never matches an existing key.
        existing_keys = (
            candidates.target.keys_for(referenced_keys, [key])
            .dropna()
            .withColumn("is_stored", lit(True))
        )
        flags = [
            bool_or(flag).alias(flag)
            for flag in ("is_named", "is_admitted", "is_stored")
        ]
        flagged_keys = (
            union_by_name([referenced_keys, existing_keys]).groupBy(key).agg(*flags)
        )
        resolved = flagged_keys.filter("is_named AND (is_admitted OR is_stored)")
        return materialize(resolved.select(key, isnull("is_stored").alias("is_new")))

    channels, videos = run_concurrently(
        mart.spark,
        lambda: resolve(
            build_channel_candidates(mart, staged.channels), "channel_id", staged.videos
        ),
        lambda: resolve(
            build_video_candidates(mart, staged.videos), "video_id", staged.pairs
        ),
    )
    return {"channel_id": channels, "video_id": videos}


def build_channel_candidates(mart: Mart, staged_channels: DataFrame) -> LoadCandidates:
    rows = staged_channels.select(*STAGING_ORDER, "channel_id", *CHANNEL_TEXT_COLUMNS)
    return LoadCandidates(mart.channels, rows, rules.CHANNEL_RULES)


def build_language_candidates(mart: Mart, staged_videos: DataFrame) -> LoadCandidates:
    return LoadCandidates(
        mart.languages,
        staged_videos.select("batch_id", LANGUAGE_COLUMN),
        rules.LANGUAGE_RULES,
    )


def build_video_candidates(mart: Mart, staged_videos: DataFrame) -> LoadCandidates:
    attributes = (
        "video_title",
        "video_description",
        LANGUAGE_COLUMN,
        "video_duration",
        "tags",
    )
    rows = staged_videos.select(*STAGING_ORDER, "video_id", *attributes)
    return LoadCandidates(mart.videos, rows, rules.VIDEO_RULES + rules.LANGUAGE_RULES)


def build_pair_candidates(
    mart: Mart, staged_pairs: DataFrame, resolved_parents: ParentTables | None = None
) -> LoadCandidates:
    rows = staged_pairs.select("query_text", "video_id", "batch_id")
    return LoadCandidates(
        mart.bridge,
        rows,
        parents=_get_parent_keys(rows, resolved_parents, video_id=mart.videos),
    )


def build_video_fact_candidates(
    mart: Mart, staged_videos: DataFrame, resolved_parents: ParentTables | None = None
) -> LoadCandidates:
    fact_cols = ("channel_id", "published_at", *VIDEO_COUNT_COLUMNS)
    rows = staged_videos.select(*STAGING_ORDER, "video_id", *fact_cols)
    parents = _get_parent_keys(
        rows, resolved_parents, channel_id=mart.channels, video_id=mart.videos
    )
    return LoadCandidates(mart.video_facts, rows, rules.VIDEO_FACT_RULES, parents)


def build_channel_fact_candidates(
    mart: Mart, staged_channels: DataFrame, resolved_parents: ParentTables | None = None
) -> LoadCandidates:
    rows = staged_channels.select(
        *STAGING_ORDER, "channel_id", "published_at", *CHANNEL_COUNT_COLUMNS
    )
    parents = _get_parent_keys(rows, resolved_parents, channel_id=mart.channels)
    return LoadCandidates(mart.channel_facts, rows, rules.CHANNEL_FACT_RULES, parents)


def build_dimension_candidates(mart: Mart, staged: Staged) -> list[LoadCandidates]:
    """Build the load candidates for the dimensions that have validation rules."""
    return [
        build_channel_candidates(mart, staged.channels),
        build_language_candidates(mart, staged.videos),
        build_video_candidates(mart, staged.videos),
    ]


def build_fact_candidates(
    mart: Mart, staged: Staged, resolved_parents: ParentTables | None = None
) -> list[LoadCandidates]:
    """Build the bridge and fact load candidates. Parents default to the current dimensions."""
    return [
        build_pair_candidates(mart, staged.pairs, resolved_parents),
        build_video_fact_candidates(mart, staged.videos, resolved_parents),
        build_channel_fact_candidates(mart, staged.channels, resolved_parents),
    ]


def quarantine(mart: Mart, *offers: LoadCandidates) -> None:
    """Quarantine the candidates' rejected rows, skipping those already quarantined."""
    quarantine_rejects(
        mart, union_by_name(candidates.refused() for candidates in offers)
    )


def quarantine_rejects(mart: Mart, rejects: DataFrame) -> None:
    """Append new rejects to the quarantine, collapsing duplicates into a ``copies`` count."""
    records = rejects.groupBy(*rejects.columns).agg(count("*").alias("copies"))
    # Without materializing, each branch of the union would trigger its own quarantine scan.
    if mart.rejects.exists():
        records = materialize(records)
    mart.rejects.append(mart.rejects.missing(records, REJECT_KEY))


def read_quarantined_orphans(mart: Mart, target: Table, schema: str) -> DataFrame:
    """Read the ``target`` rows quarantined only for a missing parent, parsed with ``schema``.

    Each row retains its quarantine key.
    """
    only_missing_parents = forall("reasons", lambda reason: reason.endswith(NO_PARENT))
    orphans = mart.rejects.read().filter(
        (col("target_table") == target.name) & only_missing_parents
    )
    parsed_fields = inline(array(from_json("record", schema, _RECORD_JSON_OPTIONS)))
    return orphans.select(*REJECT_KEY, parsed_fields)


def _get_parent_keys(
    rows: DataFrame, resolved_parents: ParentTables | None, **dimensions: Table
) -> ParentTables:
    if resolved_parents:
        return {
            column: hint_shuffle_join(resolved_parents[column]) for column in dimensions
        }
    return {
        key: hint_shuffle_join(table.keys_for(rows, [key]))
        for key, table in dimensions.items()
    }
