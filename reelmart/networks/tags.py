"""Video similarity by shared tags, and community detection on the tag co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, explode, min_by, size, struct

from reelmart.operators.communities import detect_communities
from reelmart.operators.cooccurrence import find_frequent_pairs
from reelmart.operators.joins import (
    anti_join,
    lookup_join,
    hint_shuffle_join,
    union_by_name,
)
from reelmart.operators.picking import mode_per_key
from reelmart.operators.similarity import find_similar_rows
from reelmart.reports.tags import get_tagged_videos
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs


def approx_related_videos(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.75, min_tags: int = 3
) -> DataFrame:
    """Return pairs of videos whose tag sets have a similarity of at least ``min_similarity``.

    Filtering on rare tags is cheaper here than locality-sensitive hashing, and misses no pair.
    """
    videos = get_tagged_videos(Inputs(spark, data_dir)).filter(size("tags") >= min_tags)
    pairs = find_similar_rows(videos.toDF("id", "elements"), min_similarity)
    return pairs.toDF("video_a", "video_b", "similarity")


def tag_communities(
    spark: SparkSession, data_dir: str, min_videos: int = 2
) -> DataFrame:
    """Assign each tag to a community, named after the community's most used tag.

    Communities are detected on a graph that connects tags co-occurring on at least ``min_videos``
    videos. A tag with no edges takes the most common community of its videos, or forms a singleton
    community if none of the other tags on those videos has one either.
    """
    videos = materialize(get_tagged_videos(Inputs(spark, data_dir)))
    edges = find_frequent_pairs(videos, "tags", min_videos).withColumnRenamed(
        "both_count", "weight"
    )
    assigned = materialize(
        detect_communities(edges).withColumnRenamed("node", "tag_text")
    )

    video_tags = videos.select("video_id", explode("tags").alias("tag_text"))
    video_communities = mode_per_key(
        lookup_join(video_tags, hint_shuffle_join(assigned), ["tag_text"]),
        "video_id",
        "community",
    )
    unassigned = anti_join(video_tags, hint_shuffle_join(assigned), ["tag_text"])
    inferred = mode_per_key(
        lookup_join(unassigned, hint_shuffle_join(video_communities), ["video_id"]),
        "tag_text",
        "community",
    )
    tags = materialize(
        video_tags.groupBy("tag_text")
        .agg(count("*").alias("video_count"))
        .join(
            hint_shuffle_join(union_by_name([assigned, inferred])), "tag_text", "left"
        )
        .withColumn("community", coalesce("community", "tag_text"))
    )
    communities = tags.groupBy("community").agg(
        min_by("tag_text", struct(-col("video_count"), "tag_text")).alias(
            "community_name"
        ),
        count("*").alias("community_tags"),
    )
    return lookup_join(tags, hint_shuffle_join(communities), ["community"]).select(
        "tag_text", "video_count", "community_name", "community_tags"
    )
