"""Exact medians that never collect all of a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, log1p, signum

from reelmart.operators.joins import lookup_join

# Log-scale bins have a relative width of about 0.1%, so 90,000 of them cover all 64-bit integers.
_BANDS_PER_LOG_UNIT = 1024


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the ``median`` and ``value_count`` of an integer column for each group.

    Null values are ignored, group columns must not be null, and each row counts ``weight`` times.
    A histogram with narrow bins locates the one or two bins that contain the median; only their
    distinct values are then sorted.
    """
    bin_index = floor(
        signum(value_col) * log1p(F.abs(col(value_col) * 1.0)) * _BANDS_PER_LOG_UNIT
    )
    values = df.filter(col(value_col).isNotNull()).select(
        *group_cols,
        col(value_col).alias("value"),
        bin_index.alias("band"),
        (col(weight) if weight else lit(1)).alias("copies"),
    )
    frequency = F.sum("copies").alias("copies")

    group_window = Window.partitionBy(*group_cols)
    histogram = values.groupBy(*group_cols, "band").agg(frequency)
    histogram = histogram.withColumns(
        {
            "reached": F.sum("copies").over(group_window.orderBy("band")),
            "value_count": F.sum("copies").over(group_window),
        }
    )
    median_bins = histogram.filter(_contains_median_position()).select(
        *group_cols,
        "band",
        "value_count",
        (col("reached") - col("copies")).alias("below"),
    )

    bin_window = Window.partitionBy(*group_cols, "band").orderBy("value")
    middle_values = (
        lookup_join(values, median_bins, [*group_cols, "band"])
        .groupBy(*group_cols, "band", "value_count", "below", "value")
        .agg(frequency)
        .withColumn("reached", col("below") + F.sum("copies").over(bin_window))
        .filter(_contains_median_position())
    )
    return middle_values.groupBy(*group_cols).agg(
        avg("value").alias("median"), F.max("value_count").alias("value_count")
    )


def _contains_median_position() -> Column:
    """Return whether the ``copies`` values ending at rank ``reached`` include a median rank."""
    cumulative = col("reached")
    frequency = col("copies")
    total = col("value_count")
    return (
        (frequency > 0)
        & (2 * (cumulative - frequency) <= total)
        & (total <= 2 * cumulative)
    )
