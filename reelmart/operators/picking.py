"""Per-key row selection. Each operator reduces rows map-side, before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, try_divide, xxhash64

SortOrder = Sequence[Column | str]


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each key with the ``columns`` (all by default) of its first row by ``order``."""
    return _select_row_per_key(F.min, rows, key, order, columns)


def last_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each key with the ``columns`` (all by default) of its last row by ``order``."""
    return _select_row_per_key(F.max, rows, key, order, columns)


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    For ``n`` up to 1000, Spark also applies the limit before the shuffle, so a hot key shuffles at
    most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def mode_per_key(
    rows: DataFrame, key: str, value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return the (optionally weighted) most frequent value per key and its ``vote_share``.

    Ties are broken by a hash of the value, which is consistent across keys and avoids
    lexicographic bias.
    """
    # Round so that floating-point summation order does not affect the result.
    votes = F.round(F.sum(weight_col), 9) if weight_col else count("*")
    vote_counts = rows.groupBy(key, value_col).agg(votes.alias("votes"))
    return vote_counts.groupBy(key).agg(
        max_by(value_col, struct("votes", xxhash64(value_col), value_col)).alias(
            value_col
        ),
        try_divide(F.max("votes"), F.sum("votes")).alias("vote_share"),
    )


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None,
) -> DataFrame:
    if columns is None:
        columns = [name for name in rows.columns if name not in key]
    selected_row = agg_func(struct(*dict.fromkeys([*order, *columns]))).alias("chosen")
    return (
        rows.groupBy(*key)
        .agg(selected_row)
        .selectExpr(*key, *(f"chosen.{name}" for name in columns))
    )
