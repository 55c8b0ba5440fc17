"""Graph analyses of topics and channels, based on the videos that each topic's search returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, count_distinct, lit

from reelmart.functions.text import words
from reelmart.operators.components import connected_components
from reelmart.operators.cover import find_irredundant_cover, find_essential_sets
from reelmart.operators.joins import lookup_join
from reelmart.operators.pagerank import bipartite_pagerank
from reelmart.operators.similarity import find_supersets, find_similar_sets
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs


def topic_overlap(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Find pairs of topics that return largely the same videos, so one search could be dropped.

    ``overlap`` is the Jaccard similarity of the two topics' video sets. No qualifying pair is
    missed.
    """
    members = materialize(
        Inputs(spark, data_dir).distinct_pairs().toDF("set", "element")
    )
    pairs = find_similar_sets(members, min_overlap, min_shared)
    return pairs.toDF("query_a", "query_b", "shared_videos", "overlap")


def topic_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each topic to a family: a connected component of topics linked by shared videos.

    A family is named after its lexicographically first topic. Families have no video in common, so
    each can be searched or retired independently.
    """
    pairs = materialize(Inputs(spark, data_dir).distinct_pairs().toDF("node", "link"))
    topics = materialize(connected_components(pairs))
    families = (
        lookup_join(pairs, topics, ["node"])
        .groupBy("component")
        .agg(
            F.min("node").alias("family_name"),
            count_distinct("node").alias("family_topics"),
            count_distinct("link").alias("family_videos"),
        )
    )
    return lookup_join(topics, families, ["component"]).select(
        col("node").alias("query_text"), "family_name", "family_topics", "family_videos"
    )


def minimal_topic_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag as ``chosen`` a set of topics that covers every video and has no redundant topic.

    A topic is ``essential`` if it is the only one that returns some video.
    """
    members = materialize(
        Inputs(spark, data_dir).distinct_pairs().toDF("set", "element")
    )
    return (
        members.groupBy("set")
        .agg(count("*").alias("video_count"))
        .join(
            find_essential_sets(members).withColumn("essential", lit(True)),
            "set",
            "left",
        )
        .join(
            find_irredundant_cover(members).withColumn("chosen", lit(True)),
            "set",
            "left",
        )
        .fillna(False)
        .withColumnRenamed("set", "query_text")
    )


def channel_authority(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each channel's PageRank in the bipartite graph of topics and their channels.

    Edges are weighted by video count. Unlike view counts, the score rewards appearing in many
    topics, and in topics with few other channels.
    """
    inputs = Inputs(spark, data_dir)
    edges = materialize(
        lookup_join(
            inputs.distinct_pairs(), inputs.latest_videos("channel_id"), ["video_id"]
        )
        .groupBy("channel_id", "query_text")
        .agg(count("*").alias("weight"))
    )
    scores = bipartite_pagerank(edges, "channel_id", "query_text", iterations, damping)
    channels = edges.groupBy("channel_id").agg(count("*").alias("topic_count"))
    return channels.join(scores.withColumnRenamed("score", "authority"), "channel_id")


def match_topics_to_stored_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listed topics to collected videos whose title and tags contain all the topic's words.

    This backfills videos for a new topic without running a search. Matching ignores case and word
    order, and ``already_paired`` flags matches that a search has also returned.
    """
    inputs = Inputs(spark, data_dir)
    topics = inputs.topics.select(
        col("query_text").alias("part"),
        array_distinct(words("query_text")).alias("elements"),
    )
    videos = inputs.latest_videos("video_title", "tags").select(
        col("video_id").alias("whole"),
        array_distinct(words("video_title", "tags")).alias("elements"),
    )
    matches = find_supersets(topics, videos).toDF("query_text", "video_id")
    existing_pairs = inputs.distinct_pairs().withColumn("already_paired", lit(True))
    return matches.join(existing_pairs, ["query_text", "video_id"], "left").fillna(
        False
    )
