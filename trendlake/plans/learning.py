"""Learning jobs: category prediction for uncategorised items and next-day view forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import learning, trends
from trendlake.plans.feed import silver
from trendlake.session import cut_lineage


def category_from_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category id from title, tags and description for rows that have none.

    Trained on every video whose id matched its region's document; returns one row per
    silver row without a category name, with the predicted id and its probability.
    """
    rows = silver(spark, data_dir, extra=("description",))
    model = learning.fit_category_model(learning.labelled_videos(rows))
    scored = learning.predict_categories(model, learning.uncategorised(rows))
    return scored.select("region_code", "ingestion_date", "video_id", "category_id",
                         "predicted_category_id", "confidence")


def forecast_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of every region, video and day, materialised once for fitting and forecasting."""
    return cut_lineage(learning.forecast_features(trends.dedup_latest_snapshot(silver(spark, data_dir))))


def next_day_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each video's views at the next day's last snapshot, per region and day.

    Each day's forecasts come from a model of what had been observed by that day; before
    anything was, the last count is carried forward. ``next_day_views`` is what came, if
    the video trended on the next day.
    """
    features = forecast_training(spark, data_dir)
    scored = learning.forecast(features, learning.forecast_weights(features), horizon=1)
    return scored.select(
        "region_code", "video_id", "ingestion_date", "view_count", "forecast_views", "next_day_views")
