"""Irredundant set cover: a cover from which no set can be removed."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, max_by, struct, xxhash64

from reelmart.operators.joins import anti_join, lookup_join, semi_join, union_by_name
from reelmart.session import materialize


def find_essential_sets(members: DataFrame) -> DataFrame:
    """Return each ``set`` that contains an ``element`` found in no other set."""
    set_counts = members.groupBy("element").agg(
        F.count("*").alias("sets"), F.min("set").alias("set")
    )
    return set_counts.filter(col("sets") == 1).select("set").distinct()


def find_irredundant_cover(members: DataFrame) -> DataFrame:
    """Select sets that cover all elements, each with an element that no other selected set has.

    ``members`` has distinct rows ``set, element``. A set is selected only when it is the last
    candidate for an uncovered element, so no other selected set can cover that element. Between
    selections every uncovered element votes for one candidate, preferring large ones, and sets
    with no votes are pruned. The lowest-priority candidate is always pruned or selected, so every
    iteration makes progress.
    """
    candidates, selected = members, []
    for salt in count():
        selected.append(materialize(find_essential_sets(candidates)))
        covered = (
            semi_join(candidates, selected[-1], ["set"]).select("element").distinct()
        )
        uncovered = materialize(anti_join(candidates, covered, ["element"]))
        if uncovered.isEmpty():
            break
        # Bucket sizes and re-salt the tie-breaker, or a chain of ever larger sets would take one
        # iteration per set.
        sizes = uncovered.groupBy("set").agg(
            floor(log2(F.count("*"))).alias("magnitude")
        )
        priority = struct("magnitude", xxhash64("set", lit(salt)), "set")
        preferred = lookup_join(uncovered, sizes, ["set"]).groupBy("element")
        preferred = (
            preferred.agg(max_by("set", priority).alias("set")).select("set").distinct()
        )
        candidates = semi_join(uncovered, materialize(preferred), ["set"])
    return union_by_name(selected)
