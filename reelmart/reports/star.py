"""Reports over the star schema, which holds only validated rows and their first-seen metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from reelmart.functions.times import SECONDS_PER_HOUR
from reelmart.operators.joins import lookup_join
from reelmart.plans.mart import build_mart, build_topic_videos
from reelmart.sources.inputs import Inputs
from reelmart.sources.warehouse import Mart


def topic_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate videos, channels, languages, views, likes and hours by topic and publication year.

    Reads the mart in ``data_dir``, or builds one from the staging tables there if none exists. A
    video is counted under each of its topics and is excluded if it has no fact row. The unknown
    language is included in the language count.
    """
    mart = Mart(spark, data_dir)
    if not mart.video_facts.exists():
        mart = build_mart(Inputs(spark, data_dir))
    facts = lookup_join(build_topic_videos(mart), mart.dates.read(), ["date_id"])
    return facts.groupBy("query_text", "year_num").agg(
        count("*").alias("video_count"),
        count_distinct("channel_id").alias("channel_count"),
        count_distinct("lang_id").alias("language_count"),
        F.sum("viewcount").alias("total_views"),
        F.sum("likecount").alias("total_likes"),
        (F.sum("video_duration") / SECONDS_PER_HOUR).alias("total_hours"),
    )
