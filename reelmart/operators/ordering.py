"""Skew-tolerant window functions for groups that may be too large for one task.

Normal-sized groups use a plain window. Rows of hot groups are range-partitioned into evenly sized
slices; the window is evaluated per slice and then corrected with values carried over from the
group's earlier slices. Only a slice's first group can begin in an earlier slice, which bounds the
corrections to one row per slice and makes them safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from reelmart.operators.picking import SortOrder
from reelmart.session import materialize

_HOT_GROUP_ROWS = 2_000
# The largest hot groups are listed in an IN filter. If any other group may still be extremely
# skewed, all groups are range-partitioned.
_MAX_HOT_GROUPS = 1_000
_EXTREME_SKEW_FACTOR = 500


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    skew_threshold: int = _HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the group's preceding row, null for its first.

    ``order`` must be unique within a group.
    """
    unskewed, skewed = _split_hot_groups(df, group_cols, order, skew_threshold)
    values = struct(*columns)
    last_values = skewed.groupBy("_slice", *group_cols).agg(
        max_by(values, struct(*order)).alias("_end")
    )
    cross_slice_window = Window.partitionBy(*group_cols).orderBy("_slice")
    corrections = last_values.select(
        "_slice", *group_cols, lag("_end").over(cross_slice_window).alias("_carried")
    )

    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    lagged = unskewed.union(skewed).withColumn("_local", lag(values).over(slice_window))
    corrected = _join_corrections(
        lagged, corrections.filter(col("_carried").isNotNull()), group_cols
    )
    return corrected.select(
        *df.columns, coalesce("_local", "_carried").alias("previous")
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    sum_cols: Sequence[str],
    skew_threshold: int = _HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``<column>_before`` for each of ``sum_cols``: its sum over the group's preceding rows.

    ``order`` must be unique within a group. Empty ``group_cols`` treat the whole table as one group.
    """
    unskewed, skewed = _split_hot_groups(df, group_cols, order, skew_threshold)
    preceding_frame = (Window.unboundedPreceding, -1)
    slice_totals = skewed.groupBy("_slice", *group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    cross_slice_window = (
        Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    corrections = slice_totals.select(
        "_slice",
        *group_cols,
        count("*").over(cross_slice_window).alias("_earlier_slices"),
        *(
            F.sum(name).over(cross_slice_window).alias(f"_carried_{name}")
            for name in sum_cols
        ),
    ).filter(col("_earlier_slices") > 0)

    slice_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    running_totals = [
        (
            zeroifnull(F.sum(name).over(slice_window)) + zeroifnull(f"_carried_{name}")
        ).alias(f"{name}_before")
        for name in sum_cols
    ]
    return _join_corrections(unskewed.union(skewed), corrections, group_cols).select(
        *df.columns, *running_totals
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    skew_threshold: int = _HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``position``: the 1-based row number within each group."""
    with_ones = df.withColumn("_rows", lit(1))
    running_counts = with_running_totals(
        with_ones, group_cols, order, ["_rows"], skew_threshold
    )
    return running_counts.select(
        *df.columns, (col("_rows_before") + 1).alias("position")
    )


def _split_hot_groups(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, skew_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into normal and hot groups, adding the range partition ID as ``_slice``.

    Rows of normal groups get a ``_slice`` of -1.
    """
    unsliced = df.withColumn("_slice", lit(-1))
    is_hot = lit(True)
    if group_cols:
        group_sizes = df.groupBy(xxhash64(*group_cols).alias("name")).agg(
            count("*").alias("size")
        )
        hot_groups = (
            group_sizes.filter(col("size") > skew_threshold)
            .orderBy(desc("size"))
            .take(_MAX_HOT_GROUPS)
        )
        if not hot_groups:
            return unsliced, unsliced.limit(0)
        if (
            len(hot_groups) < _MAX_HOT_GROUPS
            or hot_groups[-1].size <= _EXTREME_SKEW_FACTOR * skew_threshold
        ):
            is_hot = xxhash64(*group_cols).isin([row.name for row in hot_groups])
    # Range bounds are sampled, so materialize the result before two query plans depend on them.
    range_partitioned = df.filter(is_hot).repartitionByRange(*group_cols, *order)
    return unsliced.filter(~is_hot), materialize(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )


def _join_corrections(
    df: DataFrame, corrections: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    # A struct join key is null-safe, so a null group is corrected like any other.
    join_key = struct("_slice", *group_cols)
    keyed_corrections = corrections.withColumn("_part", join_key).drop(
        "_slice", *group_cols
    )
    return df.withColumn("_part", join_key).join(
        broadcast(keyed_corrections), "_part", "left"
    )
