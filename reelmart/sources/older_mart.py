"""Reader for a legacy mart whose video tables were exported without surrogate keys."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from reelmart import schemas
from reelmart.operators.joins import (
    lookup_join,
    lookup_join_null_safe,
    hint_shuffle_join,
)
from reelmart.operators.keys import assign_surrogate_keys
from reelmart.schemas import LANGUAGE_COLUMN
from reelmart.sources.inputs import Inputs
from reelmart.sources.table import Table


class OlderMart(Inputs):
    """Inputs that also read prior rows from ``stored_videos`` and ``stored_video_stats``, if present.

    ``stored_videos`` is denormalized, with each video's language and topics stored as text. The
    video, language and topic dimensions are derived from it, as is the bridge table, which has one
    row per listed topic, including duplicates.
    """

    def has_prior(self, table: Table) -> bool:
        return super().has_prior(table) or table.name in self._video_side

    def prior(self, table: Table) -> DataFrame:
        if table.name in self._video_side and not super().has_prior(table):
            return self._video_side[table.name].to(table.schema)
        return super().prior(table)

    @cached_property
    def quarantined_rows(self) -> DataFrame:
        """Topic-video pairs and video facts rejected by the legacy mart. Only pairs have a topic."""
        return self._read("quarantined_rows", schemas.QUARANTINED_ROWS)

    @cached_property
    def _video_side(self) -> dict[str, DataFrame]:
        if not self.has("stored_videos"):
            return {}
        mart = self._mart
        videos_df = self._read("stored_videos", schemas.STORED_VIDEOS)
        pairs_df = videos_df.select(
            "video_id", explode("query_texts").alias("query_text")
        ).dropna()
        # Surrogate keys depend only on the dimension members, so they stay consistent across
        # tables when recomputed.
        languages_df = assign_surrogate_keys(
            videos_df.select(LANGUAGE_COLUMN).distinct(), "lang_id"
        )
        topics_df = assign_surrogate_keys(
            pairs_df.select("query_text").distinct(), "query_id"
        )
        return {
            mart.languages.name: languages_df,
            mart.topics.name: topics_df,
            mart.videos.name: lookup_join_null_safe(
                videos_df, languages_df, LANGUAGE_COLUMN
            ),
            mart.bridge.name: lookup_join(
                pairs_df, hint_shuffle_join(topics_df), ["query_text"]
            ),
            mart.video_facts.name: self._read(
                "stored_video_stats", schemas.FACT_VIDEO_STAT
            ),
        }
