"""Community detection using the Louvain method (Blondel et al., 2008) with parallel node moves."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, xxhash64

from reelmart.operators.joins import lookup_join, hint_shuffle_join, union_by_name
from reelmart.session import materialize


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign a ``community`` to each ``node`` of the undirected edge list ``a, b, weight``.

    Nodes move to the neighbouring community with the largest modularity gain, until a full sweep
    no longer improves modularity. Each community is then contracted into one node of a smaller
    graph, and the process repeats until there is no further improvement.
    """
    reversed_edges = edges.select(col("b").alias("a"), col("a").alias("b"), "weight")
    graph = materialize(
        union_by_name([edges.select("a", "b", "weight"), reversed_edges])
    )
    assignments = graph.select(
        col("a").alias("node"), col("a").alias("community")
    ).distinct()
    total_weight = graph.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return assignments

    modularity = _compute_modularity(
        graph, _init_singleton_communities(graph), total_weight
    )
    while True:
        moved, new_modularity = _move_nodes(graph, total_weight, modularity)
        if new_modularity == modularity:
            return assignments
        contracted = (
            _map_edges_to_communities(graph, moved)
            .groupBy("a", "b")
            .agg(F.sum("weight").alias("weight"))
        )
        graph = materialize(contracted)
        modularity = new_modularity
        assignments = _replace_with_community(assignments, "community", moved)


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    """Return each node ``a`` with its weighted ``degree`` and itself as its community (``home``)."""
    return (
        graph.groupBy("a")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("home", col("a"))
    )


def _move_nodes(
    graph: DataFrame, total_weight: float, modularity: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase, starting from singleton communities.

    Returns each node ``a`` with its final community (``home``), and the resulting modularity.
    """
    nodes = _init_singleton_communities(graph)
    # Both directions of an edge contribute equally to modularity, so only one is joined.
    multiplicity = when(col("a") == col("b"), 1).otherwise(2)
    canonical_edges = graph.filter("a <= b").withColumn(
        "weight", col("weight") * multiplicity
    )
    for sweep in count():
        # Move half the nodes at a time, or two neighbours could swap communities indefinitely.
        in_first_half = xxhash64("a", lit(sweep)) < 0
        moved = _move_node_subset(graph, nodes, in_first_half, total_weight)
        moved = _move_node_subset(graph, moved, ~in_first_half, total_weight)
        new_modularity = _compute_modularity(
            _map_edges_to_communities(canonical_edges, moved), moved, total_weight
        )
        if new_modularity <= modularity:
            return nodes, modularity
        nodes, modularity = moved, new_modularity


def _move_node_subset(
    graph: DataFrame, nodes: DataFrame, is_active: Column, total_weight: float
) -> DataFrame:
    neighbours = _replace_with_community(
        graph.filter(is_active & (col("a") != col("b"))), "b", nodes
    )
    current = nodes.select("a", col("home").alias("b"), lit(0).alias("weight"))
    candidates = (
        union_by_name([neighbours, current])
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("ties"))
    )
    volumes = nodes.groupBy(col("home").alias("b")).agg(F.sum("degree").alias("volume"))

    is_current = col("b") == col("home")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = col("ties") - col("degree") * (volume_without_node / total_weight)
    # If two singletons would join each other, only the one with the lower degree may move.
    can_move = struct(col("volume"), col("b")) >= struct(
        col("degree").alias("volume"), col("home").alias("b")
    )
    return materialize(
        lookup_join(
            lookup_join(candidates, hint_shuffle_join(volumes), ["b"]),
            hint_shuffle_join(nodes),
            ["a"],
        )
        .filter(can_move)
        .groupBy("a", "degree")
        .agg(max_by("b", struct(gain, is_current, "b")).alias("home"))
    )


def _map_edges_to_communities(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    return _replace_with_community(
        _replace_with_community(graph, "a", nodes), "b", nodes
    )


def _replace_with_community(df: DataFrame, column: str, nodes: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its community."""
    communities = hint_shuffle_join(nodes.select(col("a").alias(column), "home"))
    return (
        lookup_join(df, communities, [column])
        .withColumn(column, col("home"))
        .select(*df.columns)
    )


def _compute_modularity(
    community_edges: DataFrame, nodes: DataFrame, total_weight: float
) -> float:
    """Return the fraction of edge weight within communities, minus that expected at random."""
    observed_term = community_edges.filter("a = b").agg(
        (F.sum("weight") / total_weight).alias("part")
    )
    expected_terms = nodes.groupBy("home").agg(
        (-((F.sum("degree") / total_weight) ** 2)).alias("part")
    )
    # Round away floating-point differences caused by non-deterministic summation order.
    return (
        union_by_name([observed_term, expected_terms])
        .agg(F.round(F.sum("part"), 9))
        .first()[0]
    )
