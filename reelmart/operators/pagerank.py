"""PageRank on an undirected bipartite graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from reelmart.operators.joins import lookup_join
from reelmart.session import materialize

_CHECKPOINT_INTERVAL = 4


def bipartite_pagerank(
    edges: DataFrame, ranked_col: str, other_col: str, iterations: int, damping: float
) -> DataFrame:
    """Return the ``score`` of each node in ``ranked_col`` after a fixed number of iterations.

    ``edges`` has one row per ``ranked_col`` and ``other_col`` pair, with a positive ``weight``, and
    is read several times. Scores are initialized uniformly. Each side's scores depend only on the
    other side's previous scores, so iterations alternate sides, at half the cost of updating both.
    """
    transitions = edges
    for node_col in (ranked_col, other_col):
        total_weights = edges.groupBy(node_col).agg(F.sum("weight").alias("total"))
        probability = (col("weight") / col("total")).alias(f"share_of_{node_col}")
        transitions = lookup_join(transitions, total_weights, [node_col]).select(
            *transitions.columns, probability
        )
    transitions = materialize(transitions)
    num_nodes = (
        sum(edges.agg(count_distinct(ranked_col), count_distinct(other_col)).first())
        or 1
    )

    src_col, dst_col = (
        (ranked_col, other_col) if iterations % 2 == 0 else (other_col, ranked_col)
    )
    scores = edges.select(src_col).distinct().withColumn("score", lit(1 / num_nodes))
    for iteration in range(1, iterations + 1):
        contributions = F.sum(col("score") * col(f"share_of_{src_col}"))
        score = ((1 - damping) / num_nodes + damping * contributions).alias("score")
        scores = lookup_join(transitions, scores, [src_col]).groupBy(dst_col).agg(score)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        src_col, dst_col = dst_col, src_col
    return scores
