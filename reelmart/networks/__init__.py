"""Similarity, clustering and ranking on the graph of topics, videos, channels and tags."""

from reelmart.networks.tags import approx_related_videos, tag_communities
from reelmart.networks.topics import (
    channel_authority,
    match_topics_to_stored_videos,
    minimal_topic_cover,
    topic_families,
    topic_overlap,
)

__all__ = [
    "approx_related_videos",
    "channel_authority",
    "match_topics_to_stored_videos",
    "minimal_topic_cover",
    "tag_communities",
    "topic_families",
    "topic_overlap",
]
