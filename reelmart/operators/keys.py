"""Surrogate keys for dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64

from reelmart.operators.joins import lookup_join_null_safe

_NUM_KEY_BUCKETS = 4096


def max_stored_value(stored: DataFrame, column: str) -> Column:
    """Return the maximum of an integer column, floored at 0, as a scalar subquery."""
    return stored.agg(greatest(F.max(column), lit(0))).scalar()


def find_new_members(df: DataFrame, dimension: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column`` missing from ``dimension``. Null counts as a value."""
    distinct_values = df.select(column).distinct()
    return lookup_join_null_safe(
        distinct_values, dimension.select(column), column, "left_anti"
    )


def assign_surrogate_keys(
    members: DataFrame,
    key: str,
    existing: DataFrame | None = None,
    lanes: int = _NUM_KEY_BUCKETS,
) -> DataFrame:
    """Assign each distinct row a unique positive ``key``, greater than any in ``existing``.

    Members are hashed into ``lanes`` buckets, which are numbered in parallel with interleaved
    sequences. Keys therefore depend only on the members, not on row order or partitioning, and a
    retried task produces the same keys. As with a database sequence, they may have gaps.
    """
    bucketed = members.withColumn("lane", pmod(xxhash64(*members.columns), lit(lanes)))
    row_number = (
        F.row_number()
        .over(Window.partitionBy("lane").orderBy(*members.columns))
        .cast("bigint")
    )
    numbered = bucketed.withColumn("step", (row_number - 1) * lanes + col("lane") + 1)
    max_existing_key = lit(0) if existing is None else max_stored_value(existing, key)
    return numbered.select(
        (max_existing_key + col("step")).alias(key), *members.columns
    )
