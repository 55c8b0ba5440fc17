"""Recommend additional search topics that a channel is likely to appear in.

Topics that return the same channels form a cluster (the ``field`` column). A topic's score for a
channel is the channel's number of links into the topic's cluster, times the topic's share of that
cluster's links. The ranking within a cluster is therefore the same for every channel, so the exact
top-N recommendations come from the top of each ranking, with no channel-topic cross join.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from reelmart.operators.joins import lookup_join, hint_shuffle_join, union_by_name
from reelmart.operators.ordering import with_row_number
from reelmart.operators.picking import mode_per_key, top_n_per_key
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs
from reelmart.sources.warehouse import collect_batch_ids, in_batches

_POSITIONS_PER_ROW = 10_000


def recommend_topics_to_channels(
    spark: SparkSession, data_dir: str, count: int = 5, held_out_runs: int = 5
) -> DataFrame:
    """Return each channel's top ``count`` topics among those it has not yet appeared in.

    The last ``held_out_runs`` runs are excluded from training so they can be used for evaluation.
    """
    inputs = Inputs(spark, data_dir)
    batch_ids = collect_batch_ids(inputs.staged_pairs)
    train_df = inputs.staged_pairs.filter(
        in_batches(batch_ids[: max(len(batch_ids) - held_out_runs, 0)])
    )
    pairs_df = train_df.select("query_text", "video_id").distinct()
    links_df = lookup_join(
        pairs_df, hint_shuffle_join(inputs.latest_videos("channel_id")), ["video_id"]
    )
    return suggest_topics(
        materialize(links_df.select("channel_id", "query_text").distinct()), count
    )


def suggest_topics(links_df: DataFrame, count: int) -> DataFrame:
    """Suggest ``count`` new topics per channel from distinct ``channel_id, query_text`` links.

    If a channel's own clusters have too few candidates, fall back to the most popular topics.
    """
    topics_df = links_df.groupBy("query_text").agg(F.count("*").alias("channels"))
    clustered_df = materialize(
        topics_df.join(hint_shuffle_join(cluster_topics(links_df)), "query_text")
    )
    fallback_df = topics_df.withColumns({"field": lit(""), "fallback": lit(True)})
    members_df = union_by_name(
        [clustered_df.withColumn("fallback", lit(False)), fallback_df]
    )
    cluster_keys = ["fallback", "field"]
    rankings_df = with_row_number(
        members_df, cluster_keys, [desc("channels"), "query_text"]
    )
    cluster_sizes_df = members_df.groupBy(*cluster_keys).agg(
        F.sum("channels").alias("field_links")
    )

    affinities_df = (
        lookup_join(links_df, hint_shuffle_join(members_df), ["query_text"])
        .groupBy("channel_id", *cluster_keys)
        .agg(F.count("*").alias("known"))
    )
    with_sizes_df = lookup_join(
        affinities_df, hint_shuffle_join(cluster_sizes_df), cluster_keys
    )
    # A channel's existing topics occupy at most `known` positions, so `known + count` is enough.
    top_positions_df = _explode_positions(
        with_sizes_df.withColumn("last", col("known") + count)
    )
    score = col("known") * (col("channels") / col("field_links"))
    candidates_df = (
        lookup_join(
            top_positions_df,
            hint_shuffle_join(rankings_df),
            [*cluster_keys, "position"],
        )
        .groupBy("channel_id", "query_text")
        .agg(
            F.max(when(~col("fallback"), score)).alias("score"),
            F.max("channels").alias("channels"),
        )
        .join(hint_shuffle_join(links_df), ["channel_id", "query_text"], "left_anti")
    )
    order_by = [col("score").desc_nulls_last(), desc("channels"), "query_text"]
    suggestions_df = top_n_per_key(
        candidates_df, ["channel_id"], order_by, count, "suggestion_rank"
    )
    return suggestions_df.select("channel_id", "suggestion_rank", "query_text")


def cluster_topics(links_df: DataFrame) -> DataFrame:
    """Assign each topic a cluster (``field``) by label propagation on the topic-channel graph.

    Each channel's vote is weighted by the share of its links in its dominant cluster, so a channel
    that appears in every topic does not merge clusters. Iterates until modularity stops improving.
    """
    clusters_df = links_df.select(
        "query_text", col("query_text").alias("field")
    ).distinct()
    best_modularity = -math.inf
    while True:
        channel_labels_df = mode_per_key(
            lookup_join(links_df, hint_shuffle_join(clusters_df), ["query_text"]),
            "channel_id",
            "field",
        )
        votes_df = materialize(
            lookup_join(links_df, hint_shuffle_join(channel_labels_df), ["channel_id"])
            .groupBy("query_text", "field")
            .agg(F.sum("vote_share").alias("vote_share"), F.count("*").alias("links"))
        )
        topic_labels_df = mode_per_key(votes_df, "query_text", "field", "vote_share")
        new_clusters_df = materialize(topic_labels_df.drop("vote_share"))
        modularity = _compute_modularity(votes_df, new_clusters_df)
        if modularity <= best_modularity:
            return clusters_df
        clusters_df = new_clusters_df
        best_modularity = modularity


def _compute_modularity(votes_df: DataFrame, clusters_df: DataFrame) -> float:
    """Return the fraction of intra-cluster links minus the fraction expected by chance."""
    topic_clusters_df = hint_shuffle_join(
        clusters_df.withColumnRenamed("field", "topic_field")
    )
    endpoints_df = lookup_join(votes_df, topic_clusters_df, ["query_text"]).select(
        "links",
        (col("field") == col("topic_field")).alias("is_inside"),
        posexplode(array("field", "topic_field")).alias("side", "field"),
    )

    def sum_links_if(condition: Column) -> Column:
        return F.sum(when(condition, col("links")).otherwise(0))

    cluster_stats_df = endpoints_df.groupBy("field").agg(
        (sum_links_if(col("is_inside")) / 2).alias("inside"),
        sum_links_if(col("side") == 0).cast("double").alias("of_channels"),
        sum_links_if(col("side") == 1).alias("of_topics"),
    )
    total_links = F.sum("of_channels")
    expected_links = F.sum(col("of_channels") * col("of_topics")) / total_links
    return (
        cluster_stats_df.agg(
            F.round((F.sum("inside") - expected_links) / total_links, 9)
        ).first()[0]
        or 0.0
    )


def _explode_positions(df: DataFrame) -> DataFrame:
    """Explode each row into ``position`` 1 to ``last``, in blocks to avoid one large array."""
    last = col("last")
    block_starts = sequence(lit(1), last, lit(_POSITIONS_PER_ROW))
    block_positions = sequence(
        "start", least(col("start") + _POSITIONS_PER_ROW - 1, last)
    )
    return df.withColumn("start", explode(block_starts)).withColumn(
        "position", explode(block_positions)
    )
