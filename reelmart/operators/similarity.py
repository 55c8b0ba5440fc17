"""Exact Jaccard similarity and set containment joins that avoid an all-pairs comparison.

The similarity joins use prefix filtering (Xiao et al., 2008). With elements sorted by ascending
frequency, two sets that share ``n`` elements must have a match before the last ``n - 1`` of either.
Frequent elements sort last, so they count towards similarity but do not generate candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.functions.expressions import digest
from reelmart.operators.joins import lookup_join, semi_join, union_by_name, tiled_join
from reelmart.operators.ordering import with_row_number
from reelmart.session import materialize


def find_similar_sets(
    members: DataFrame, threshold: float, min_shared: int = 1
) -> DataFrame:
    """Return all set pairs ``a < b`` that meet the minimum ``shared`` count and ``similarity``.

    ``members`` has distinct ``set, element`` rows and is read several times. Sets are never
    collected into arrays, so they can be of any size.
    """
    set_sizes = members.groupBy("set").agg(count("*").alias("size"))
    frequencies = (
        members.groupBy("element").agg(count("*").alias("uses")).filter(col("uses") > 1)
    )
    shared_members = lookup_join(members, frequencies, ["element"])
    shared_members = lookup_join(
        shared_members, set_sizes.filter(col("size") >= min_shared), ["set"]
    )
    # Ranked most frequent first, an element's position is an upper bound on the remaining overlap.
    ranked = with_row_number(shared_members, ["set"], [desc("uses"), desc("element")])
    ranked = ranked.select("element", "set", "size", col("position").alias("reach"))

    in_prefix = (col("reach") >= min_shared) & _can_reach_overlap(
        "reach", threshold * col("size")
    )
    prefix_matches = _generate_candidate_pairs(
        materialize(ranked.filter(in_prefix)), "element", threshold
    )
    candidates = prefix_matches.select(
        "set", "size", "larger_set", "larger_size"
    ).distinct()
    larger_members = members.withColumnRenamed("set", "larger_set")
    overlaps = (
        semi_join(
            tiled_join(candidates, members, ["set"]),
            larger_members,
            ["larger_set", "element"],
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
    )
    pairs = overlaps.select(
        *_order_pair("set", "larger_set"), "shared", _jaccard(col("shared"))
    )
    return pairs.filter(
        (col("shared") >= min_shared) & (col("similarity") >= threshold)
    )


def find_similar_rows(df: DataFrame, threshold: float) -> DataFrame:
    """Return all id pairs ``a < b`` whose ``similarity`` meets ``threshold``, which must exceed 0.5.

    ``df`` has an ``id`` and ``elements``, a non-empty sorted array without duplicates. Identical
    sets are deduplicated before comparison. At such a threshold, distinct similar sets share at
    least two elements, so candidates must match on a pair of rare elements, which keeps false
    positives low.
    """
    if threshold <= 0.5:
        raise ValueError(
            "the threshold must be above 0.5; use similar_groups for lower ones"
        )
    df = materialize(df.select("id", "elements", digest("elements").alias("set")))
    members = (
        df.drop("id").distinct().select("set", explode("elements").alias("element"))
    )
    frequencies = members.groupBy("element").agg(count("*").alias("uses"))
    # The collected array is never larger than the input array it came from.
    shared_elements = collect_list(when(col("uses") > 1, struct("uses", "element")))
    sets = materialize(
        lookup_join(members, frequencies, ["element"])
        .groupBy("set")
        .agg(
            count("*").alias("size"),
            sort_array(shared_elements)["element"].alias("elements"),
        )
    )

    second_elements = sets.select("*", posexplode("elements").alias("index", "second"))
    second_elements = second_elements.withColumn(
        "reach", size("elements") - col("index") + 1
    )
    signatures = (
        second_elements.filter(_can_reach_overlap("reach", threshold * col("size")))
        .withColumn("first", explode(F.slice("elements", 1, "index")))
        .select(xxhash64("first", "second").alias("signature"), "set", "size", "reach")
    )
    candidates = _generate_candidate_pairs(signatures, "signature", threshold).select(
        "set", "larger_set"
    )
    candidate_sets = lookup_join(
        lookup_join(candidates.distinct(), sets, ["set"]),
        _prefix_larger_columns(sets),
        ["larger_set"],
    )
    overlap = size(array_intersect("elements", "larger_elements"))
    scored_pairs = candidate_sets.select("set", "larger_set", _jaccard(overlap))

    ids = df.select("id", "set")
    duplicate_sets = ids.groupBy("set").count().filter(col("count") > 1)
    exact_matches = duplicate_sets.select(
        "set", col("set").alias("larger_set"), lit(1.0).alias("similarity")
    )
    similar_sets = union_by_name(
        [scored_pairs.filter(col("similarity") >= threshold), exact_matches]
    )
    pairs = tiled_join(
        tiled_join(similar_sets, ids, ["set"]),
        _prefix_larger_columns(ids),
        ["larger_set"],
    )
    is_canonical_pair = (col("set") != col("larger_set")) | (
        col("id") < col("larger_id")
    )
    return pairs.filter(is_canonical_pair).select(
        *_order_pair("id", "larger_id"), "similarity"
    )


def find_supersets(subsets: DataFrame, supersets: DataFrame) -> DataFrame:
    """Pair each ``part`` with every ``whole`` whose ``elements`` are a superset of its own.

    Both inputs hold arrays without duplicates; an empty subset matches nothing. Each subset is
    compared only with the candidate supersets that contain its rarest element.
    """
    supersets = materialize(supersets)
    postings = supersets.withColumn("element", explode("elements"))
    frequencies = postings.groupBy("element").agg(count("*").alias("uses"))
    subsets = subsets.select("part", sort_array("elements").alias("needed"))
    subset_elements = (
        subsets.select("needed").distinct().withColumn("element", explode("needed"))
    )
    rarest_element = min_by("element", struct(zeroifnull("uses"), "element")).alias(
        "element"
    )
    blocking_keys = materialize(
        lookup_join(subset_elements, frequencies, ["element"], "left")
        .groupBy("needed")
        .agg(rarest_element)
    )

    missing_count = size(array_except("needed", "elements"))
    matches = (
        tiled_join(postings, blocking_keys, ["element"])
        .filter(missing_count == 0)
        .select("needed", "whole")
    )
    return tiled_join(matches, subsets, ["needed"]).select("part", "whole")


def _generate_candidate_pairs(
    entries: DataFrame, key: str, threshold: float
) -> DataFrame:
    """Pair each ``set`` with the larger sets that match on ``key`` and pass the positional filter.

    ``reach`` is an upper bound on a set's overlap with another if ``key`` is their first match.
    """
    overlap_ratio = threshold / (1 + threshold)
    smaller = entries.filter(
        _can_reach_overlap("reach", overlap_ratio * 2 * col("size"))
    )
    larger = _prefix_larger_columns(
        entries.filter(_can_reach_overlap("reach", threshold * col("size"))), keep=key
    )
    min_overlap = overlap_ratio * (col("size") + col("larger_size"))
    is_smaller = (col("size") < col("larger_size")) | (
        (col("size") == col("larger_size")) & (col("set") < col("larger_set"))
    )
    return tiled_join(larger, smaller, [key]).filter(
        is_smaller
        & _can_reach_overlap("reach", min_overlap)
        & _can_reach_overlap("larger_reach", min_overlap)
    )


def _can_reach_overlap(max_overlap_col: str, min_overlap: Column) -> Column:
    # The tolerance stops floating-point error from pruning a pair exactly on the threshold.
    return col(max_overlap_col) >= min_overlap * (1 - 1e-12)


def _prefix_larger_columns(df: DataFrame, keep: str | None = None) -> DataFrame:
    return df.toDF(*(name if name == keep else f"larger_{name}" for name in df.columns))


def _jaccard(overlap: Column) -> Column:
    return (overlap / (col("size") + col("larger_size") - overlap)).alias("similarity")


def _order_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        least(left_col, right_col).alias("a"),
        greatest(left_col, right_col).alias("b"),
    ]
