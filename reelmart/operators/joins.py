"""Join and upsert helpers. Spark broadcasts by size unless a side uses ``hint_shuffle_join``.

Regardless of its row count, a broadcast table takes a whole memory page of up to 64 MB, unless its
join key is a single integer, in which case it starts at 1 MB. Every load joins small dimensions
several times, so those joins use integer keys.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

_TILE_ROWS = 1_000
_TILE_COLUMNS = ("_left_strip", "_right_strip")
# A Bloom filter of 64 KB to 128 MB, with a 1% false positive rate for up to 100 million keys.
_MIN_BLOOM_BLOCKS = 2**10
_FILTER_BLOCKS = 2**21
_KEYS_PER_BLOCK = 48
_WORDS_PER_BLOCK = 8


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint that the next join of ``df`` should be a sort-merge join rather than a broadcast.

    A broadcast passes through the driver, and Spark chooses one by compressed size, which greatly
    underestimates tables with repetitive keys. Use this where both sides grow with the data.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle, which is not the case for a side that was just grouped by the key. Adding the key's
    hash to the join key forces a new shuffle on both sides, so a hot key is always split.
    """
    # One bit is enough to force the shuffle, and unlike a full hash it compresses well.
    key_hash = xxhash64(*key).bitwiseAND(1)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, ["_key_hash", *key], how).drop("_key_hash")


def lookup_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a single column using null-safe equality.

    String keys are joined on their hash and then compared in full.
    """
    left_key = col(key)
    right_key = col("_table_key")
    condition = left_key.eqNullSafe(right_key)
    # Equal keys have equal hashes only if they have the same type.
    if df.schema[key].dataType == lookup_df.schema[key].dataType == StringType():
        # Use between, as Spark would add a plain equality to the join key. Structs make it null-safe.
        left_struct, right_struct = (
            struct(key_col.alias("text")) for key_col in (left_key, right_key)
        )
        condition = [
            xxhash64(left_key) == xxhash64(right_key),
            left_struct.between(right_struct, right_struct),
        ]
    return df.join(lookup_df.withColumnRenamed(key, "_table_key"), condition, how).drop(
        "_table_key"
    )


def lookup_join_on_date(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, but on a single date column, using the epoch day as the join key.

    Neither side is partitioned by epoch day, so a skewed date is split like any other hot key.
    """
    lookup_by_day = lookup_df.withColumn("_day", unix_date(key)).drop(key)
    return df.join(lookup_by_day, unix_date(key) == col("_day"), how).drop("_day")


def semi_join(df: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``lookup_df``, which should have few rows per key."""
    return lookup_join(df, lookup_df.select(*key), key, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``lookup_df``, which should have few rows per key."""
    return lookup_join(df, lookup_df.select(*key), key, "left_anti")


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``lookup_df``, plus a few false positives, without shuffling ``df``.

    This prefilters a huge table before an exact join with a much smaller one, which Spark does
    not do for anti joins. Only a Bloom filter of about eleven bits per key is broadcast.
    """
    key_count = lookup_df.agg(approx_count_distinct(xxhash64(*key), rsd=0.1)).first()[0]
    block_count = min(
        max(key_count // _KEYS_PER_BLOCK, _MIN_BLOOM_BLOCKS), _FILTER_BLOCKS
    )
    block_index = pmod(xxhash64(*key), block_count)
    bit_hash = xxhash64(*key, lit(1))
    bit_offsets = [
        shiftright(bit_hash, 6 * word).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), offset.cast("int"))
        for offset in bit_offsets
    ]
    bloom_filter = lookup_df.groupBy(block_index.alias("_block")).agg(
        array(*map(bit_or, masks)).alias("_words")
    )
    bit_checks = [
        col("_words")[word].bitwiseAND(mask) != 0 for word, mask in enumerate(masks)
    ]
    return df.join(
        broadcast(bloom_filter),
        [block_index == col("_block"), *bit_checks],
        "left_semi",
    )


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with all rows of each updated key replaced, and new keys inserted."""
    unchanged = anti_join(target, updates, key)
    return unchanged.select(*target.columns).union(updates.select(*target.columns))


def tiled_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_rows: int = _TILE_ROWS
) -> DataFrame:
    """Inner join distinct rows, salting keys that are skewed on either side or on both.

    Such a key has small inputs and a large output, which adaptive query execution cannot predict.
    Each side is hashed into buckets of about ``tile_rows`` rows, and every pair of left and right
    buckets forms a tile. Tiles are spread over a fixed number of partitions, or their tiny inputs
    would be coalesced back into one task.
    """
    keys_by_side = left.select(*key, lit(0).alias("_side")).union(
        right.select(*key, lit(1))
    )
    bucket_counts = [
        ceil(count_if(col("_side") == side) / tile_rows) for side in (0, 1)
    ]
    buckets_per_key = keys_by_side.groupBy(*key).agg(
        array(*bucket_counts).alias("_strips")
    )
    hot_keys = buckets_per_key.filter(array_max("_strips") > 1)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, side: int) -> DataFrame:
        num_buckets, num_other_buckets = (
            coalesce(col("_strips")[index], lit(1)) for index in (side, 1 - side)
        )
        other_bucket = explode(
            when(num_other_buckets > 0, sequence(lit(0), num_other_buckets - 1))
        )
        return (
            lookup_join(df, hot_keys, key, "left")
            .withColumn(_TILE_COLUMNS[side], pmod(xxhash64(*df.columns), num_buckets))
            .withColumn(_TILE_COLUMNS[1 - side], other_bucket)
            .drop("_strips")
            .repartition(num_partitions, *key, *_TILE_COLUMNS)
        )

    return (
        assign_tiles(left, 0)
        .join(assign_tiles(right, 1), [*key, *_TILE_COLUMNS])
        .drop(*_TILE_COLUMNS)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
