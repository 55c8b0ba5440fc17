"""Least-squares baselines for views and subscribers, fitted from aggregated moments."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    covar_pop,
    lit,
    log1p,
    regr_slope,
    timestamp_micros,
    unix_micros,
    when,
)

from reelmart.functions.times import MICROS_PER_DAY, days_between
from reelmart.history.channels import subscriber_readings
from reelmart.operators.joins import lookup_join
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> Column:
    """Fit ordinary least squares with an intercept and return a column predicting ``target``.

    Means and covariances are computed in a single pass. Constant and collinear features are safe
    because the normal equations are solved for the minimum-norm solution.
    """
    columns = [*features, target]
    covariances = [array(*(covar_pop(a, b) for b in columns)) for a in features]
    count, means, moments = df.agg(
        F.count("*"), array(*map(avg, columns)), array(*covariances)
    ).first()
    if count == 0:
        return lit(None).cast("double")
    feature_cov = np.array(moments)[:, :-1]
    target_cov = np.array(moments)[:, -1]
    std = np.sqrt(np.diag(feature_cov))
    std[std == 0] = 1.0
    correlations = feature_cov / np.outer(std, std)
    coefficients = np.linalg.lstsq(correlations, target_cov / std, rcond=1e-12)[0] / std
    terms = zip(features, means, coefficients.tolist())
    return sum(
        ((col(name) - mean) * coef for name, mean, coef in terms), lit(means[-1])
    )


def expected_views_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's log views and those predicted from subscriber count, duration and age.

    The residual shows how far a video is above or below its peers. Videos are excluded if any of
    the four values is null or negative.
    """
    inputs = Inputs(spark, data_dir)
    videos_df = inputs.latest_videos(
        "batch_id", "channel_id", "published_at", "video_duration", "viewcount"
    )
    videos_df = lookup_join(
        videos_df, inputs.latest_channels("subscriber_count"), ["channel_id"]
    )
    videos_df = inputs.in_logged_runs(videos_df)
    measures = {
        "log_subscribers": col("subscriber_count"),
        "log_duration": col("video_duration"),
        "log_age": days_between("published_at", "start_date"),
        "log_views": col("viewcount"),
    }
    log_columns = [
        when(value >= 0, log1p(value)).alias(name) for name, value in measures.items()
    ]
    train_df = materialize(videos_df.select("video_id", *log_columns).dropna())
    prediction = fit_least_squares(
        train_df, "log_views", ["log_subscribers", "log_duration", "log_age"]
    )
    return train_df.select(
        "video_id", "log_views", prediction.alias("expected_log_views")
    )


def forecast_channel_subscribers(
    spark: SparkSession, data_dir: str, days_ahead: int = 7
) -> DataFrame:
    """Extrapolate the linear subscriber trend of channels with at least three snapshot times.

    The forecast is for ``days_ahead`` days after the channel's latest snapshot, and is neither
    rounded nor clipped at zero. It shows which channels are about to cross the subscriber threshold.
    """
    inputs = Inputs(spark, data_dir)
    reference_time = inputs.run_log.agg(F.max("start_date")).scalar()
    snapshots_df = subscriber_readings(inputs).withColumn(
        "day", days_between(reference_time, "start_date")
    )
    horizon = F.max("day") + days_ahead - avg("day")
    forecast = avg("subscriber_count") + regr_slope("subscriber_count", "day") * horizon
    forecast_at = unix_micros(F.max("start_date")) + days_ahead * MICROS_PER_DAY
    forecasts_df = snapshots_df.groupBy("channel_id").agg(
        F.count("*").alias("readings"),
        timestamp_micros(forecast_at).alias("forecast_at"),
        forecast.alias("forecast_subscribers"),
        count_distinct("start_date").alias("times"),
    )
    return forecasts_df.filter(col("times") >= 3).drop("times")
