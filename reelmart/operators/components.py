"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from reelmart.operators.joins import lookup_join
from reelmart.session import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign each ``node`` to its connected ``component``.

    ``memberships`` has distinct rows ``node, link``. A link is a hyperedge that is never expanded
    into node pairs, so it may connect any number of nodes. A component is identified by one of its
    nodes.

    In each iteration every node merges into the neighbour with the lowest hash. That removes a
    constant fraction of the nodes on average, so even a long chain needs few iterations.
    """
    remaining, mappings = memberships, []
    for salt in count():
        rank = struct(xxhash64("node", lit(salt)).alias("draw"), "node")
        links = remaining.groupBy("link").agg(
            F.min(rank).alias("best"), F.count("*").alias("size")
        )
        linked = lookup_join(remaining, links.filter(col("size") > 1), ["link"])
        mapping = materialize(
            linked.groupBy("node").agg(F.min("best")["node"].alias("component"))
        )
        if mapping.isEmpty():
            break
        mappings.append(mapping)
        contracted = lookup_join(linked, mapping, ["node"]).select(
            col("component").alias("node"), "link"
        )
        remaining = materialize(contracted.distinct())

    # Later mappings are smaller, so they are resolved first.
    resolved = mapping
    identity_mapping = memberships.select(
        "node", col("node").alias("component")
    ).distinct()
    for earlier_mapping in [*reversed(mappings), identity_mapping]:
        roots = resolved.select(
            col("node").alias("component"), col("component").alias("root")
        )
        resolved = lookup_join(earlier_mapping, roots, ["component"], "left").select(
            "node", coalesce("root", "component").alias("component")
        )
    return resolved
