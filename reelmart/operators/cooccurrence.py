"""Co-occurrence counts for frequent pairs of elements in an array column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from reelmart.functions.expressions import digest
from reelmart.operators.joins import lookup_join, hint_shuffle_join

_BLOCK_SIZE = 64


def find_frequent_pairs(df: DataFrame, column: str, min_support: int) -> DataFrame:
    """Find the element pairs ``a < b`` that co-occur in at least ``min_support`` rows.

    ``column`` must hold sorted arrays without duplicates. Returns ``a, b, both_count, a_count,
    b_count``. Counts are exact, but pair generation is kept cheap: identical sets are deduplicated,
    elements below ``min_support`` are pruned first, and long sets are split into blocks that
    separate tasks pair with the subsequent elements.
    """
    distinct_sets = df.groupBy(col(column).alias("elements")).agg(
        count("*").alias("copies")
    )
    sets_with_id = distinct_sets.withColumn("set_id", digest("elements"))
    members = sets_with_id.select(
        "set_id", "copies", explode("elements").alias("element")
    )
    frequent = (
        members.groupBy("element")
        .agg(F.sum("copies").alias("rows"))
        .filter(col("rows") >= min_support)
    )
    # collect_list is bounded here: a pruned set is never longer than its source array.
    pruned = (
        lookup_join(members, hint_shuffle_join(frequent), ["element"])
        .groupBy("set_id", "copies")
        .agg(sort_array(collect_list(struct("element", "rows"))).alias("elements"))
    )

    size = F.size("elements")
    blocks = (
        pruned.withColumn("start", explode(sequence(lit(1), size, lit(_BLOCK_SIZE))))
        .select(
            "set_id",
            "start",
            "copies",
            F.slice("elements", "start", size).alias("elements"),
        )
        .repartition("set_id", "start")
    )
    left_elements = blocks.select(
        "*", posexplode(F.slice("elements", 1, _BLOCK_SIZE)).alias("index", "a")
    )
    pairs = left_elements.withColumn(
        "b", explode(F.slice("elements", col("index") + 2, size))
    )
    pair_counts = pairs.groupBy(
        col("a.element").alias("a"),
        col("b.element").alias("b"),
        col("a.rows").alias("a_count"),
        col("b.rows").alias("b_count"),
    ).agg(F.sum("copies").alias("both_count"))
    return pair_counts.filter(col("both_count") >= min_support).select(
        "a", "b", "both_count", "a_count", "b_count"
    )
