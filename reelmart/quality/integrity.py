"""Integrity checks that report the keys and rows violating a constraint."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelmart import rules
from reelmart.operators.constraints import (
    MaxLength,
    find_rule_violations,
    find_orphaned_references,
    find_duplicate_keys,
)
from reelmart.operators.joins import union_by_name
from reelmart.plans.mart import build_mart
from reelmart.settings import ID_LENGTH
from reelmart.sources.inputs import Inputs
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Mart


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the mart, in the run log or within a staged batch.

    Parquet does not enforce uniqueness, and duplicate keys cause join fan-out. Each result row has
    the rule name, the key columns that apply to that rule, and the number of ``copies``.
    """
    inputs = Inputs(spark, data_dir)

    def find_duplicates(
        rule_name: str, df: DataFrame, **key_columns: Column
    ) -> DataFrame:
        duplicates = find_duplicate_keys(
            df, [column.alias(name) for name, column in key_columns.items()]
        )
        return duplicates.withColumn("rule_name", lit(rule_name))

    batch_id = col("batch_id")
    channel_id = col("channel_id")
    video_id = col("video_id")
    full_date = col("full_date").cast("string")
    query_text = col("query_text")
    violations = [
        find_duplicates("channel", inputs.prior_channels, key_text=channel_id),
        find_duplicates("date_id", inputs.prior_dates, key_id=col("date_id")),
        find_duplicates("day", inputs.prior_dates, key_text=full_date),
        find_duplicates(
            "channel_fact", inputs.prior_channel_facts, key_text=channel_id
        ),
        find_duplicates("run", inputs.run_log, key_id=batch_id),
        find_duplicates(
            "staged_video", inputs.staged_videos, key_id=batch_id, key_text=video_id
        ),
        find_duplicates(
            "staged_channel",
            inputs.staged_channels,
            key_id=batch_id,
            key_text=channel_id,
        ),
        find_duplicates(
            "staged_pair",
            inputs.staged_pairs,
            key_id=batch_id,
            key_text=video_id,
            query_text=query_text,
        ),
    ]
    return union_by_name(violations).select(
        "rule_name", "key_id", "key_text", "query_text", "copies"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign keys in the existing mart and in staging before it is loaded.

    Missing date keys are reported in ``missing_id`` and all others in ``missing_text``.
    ``child_rows`` is the number of rows referencing the key.
    """
    inputs = Inputs(spark, data_dir)

    def find_orphans(
        rule_name: str, child_df: DataFrame, parent_df: DataFrame, key: str
    ) -> DataFrame:
        missing_key = col(key).alias(
            "missing_id" if key == "date_id" else "missing_text"
        )
        orphans = find_orphaned_references(child_df, parent_df, key)
        return orphans.select(
            lit(rule_name).alias("rule_name"), missing_key, "child_rows"
        )

    all_channels = union_by_name([inputs.staged_channels, inputs.prior_channels])
    violations = [
        find_orphans(
            "fact_channel",
            inputs.prior_channel_facts,
            inputs.prior_channels,
            "channel_id",
        ),
        find_orphans(
            "fact_date", inputs.prior_channel_facts, inputs.prior_dates, "date_id"
        ),
        find_orphans(
            "pair_video", inputs.staged_pairs, inputs.staged_videos, "video_id"
        ),
        find_orphans("video_channel", inputs.staged_videos, all_channels, "channel_id"),
    ]
    return union_by_name(violations).select(
        "rule_name", "missing_id", "missing_text", "child_rows"
    )


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged values that violate a not-null or length rule of their target mart table.

    A load would quarantine these rows. Lengths are in code points, and empty strings are not null.
    """
    inputs = Inputs(spark, data_dir)
    video_rules = (
        *rules.VIDEO_RULES,
        *rules.LANGUAGE_RULES,
        *rules.VIDEO_FACT_RULES,
        MaxLength("channel_id", ID_LENGTH),
    )
    checks_by_table = {
        "staged_videos": (inputs.staged_videos, video_rules),
        "staged_channels": (
            inputs.staged_channels,
            rules.CHANNEL_RULES + rules.CHANNEL_FACT_RULES,
        ),
    }
    return union_by_name(
        find_rule_violations(df, table_rules, ["row_id"]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, (df, table_rules) in checks_by_table.items()
    )


def check_loaded_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load in a temporary mart and count its unique key and foreign key violations."""
    return count_mart_violations(build_mart(Inputs(spark, data_dir)))


def count_mart_violations(mart: Mart) -> DataFrame:
    """Count the ``violations`` of each unique key and foreign key; all are 0 for a valid mart."""
    unique_keys = [
        (mart.channels, ["channel_id"]),
        (mart.dates, ["date_id"]),
        (mart.dates, ["full_date"]),
        (mart.languages, ["lang_id"]),
        (mart.languages, ["default_audio_language"]),
        (mart.topics, ["query_id"]),
        (mart.topics, ["query_text"]),
        (mart.videos, ["video_id"]),
        (mart.bridge, ["video_id", "query_id"]),
        (mart.video_facts, ["video_id"]),
        (mart.channel_facts, ["channel_id"]),
        (mart.run_log, ["batch_id"]),
    ]
    foreign_keys = [
        (mart.videos, "lang_id", mart.languages),
        (mart.bridge, "video_id", mart.videos),
        (mart.bridge, "query_id", mart.topics),
        (mart.video_facts, "video_id", mart.videos),
        (mart.video_facts, "channel_id", mart.channels),
        (mart.video_facts, "date_id", mart.dates),
        (mart.channel_facts, "channel_id", mart.channels),
        (mart.channel_facts, "date_id", mart.dates),
    ]

    def count_violations(
        table: Table, rule_name: str, violations: DataFrame
    ) -> DataFrame:
        return violations.agg(
            lit(table.name).alias("table_name"),
            lit(rule_name).alias("rule_name"),
            count("*").alias("violations"),
        )

    duplicate_counts = [
        count_violations(
            table, f"unique {', '.join(key)}", find_duplicate_keys(table.read(), key)
        )
        for table, key in unique_keys
    ]
    orphan_counts = [
        count_violations(
            child,
            f"{key} in {parent.name}",
            find_orphaned_references(child.read(), parent.read(), key),
        )
        for child, key, parent in foreign_keys
    ]
    return union_by_name(duplicate_counts + orphan_counts)
