"""Silver to gold: daily category totals, all-time channel totals, each day's most-liked entry.

Aggregations run as partial (map-side) plus final hash aggregates, so a hot region or
channel never funnels its raw rows into one task. Sums of only NULLs stay NULL here;
the reports decide how to show them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAILY_KEYS = ["region_code", "ingestion_date", "category_name"]


def daily_category_performance(silver: DataFrame) -> DataFrame:
    """Per region, date and category name: summed views, likes, comments and entries.

    Every silver row counts, repeats included; ``video_count`` counts rows with an id.
    A NULL category name is a group of its own; distinct ids sharing a name merge.
    """
    return (silver.groupBy(*DAILY_KEYS)
            .agg(F.sum("view_count").alias("total_views"),
                 F.sum("like_count").alias("total_likes"),
                 F.sum("comment_count").alias("total_comments"),
                 F.count("video_id").alias("video_count")))


def channel_performance(silver: DataFrame) -> DataFrame:
    """All-time totals per exact channel title over all silver rows.

    ``total_videos`` counts appearances (rows with an id), not distinct videos, and
    views are summed again for every snapshot a video is in. Channels that share a
    title merge; the NULL title is one group.
    """
    return (silver.groupBy("channel_title")
            .agg(F.count("video_id").alias("total_videos"),
                 F.sum("view_count").alias("total_views"),
                 F.sum("like_count").alias("total_likes")))


# Order that picks a day's most-liked entry: likes, then views, descending, then the
# text columns ascending; NULLs last at every step so the pick never depends on load order.
def most_liked_order() -> list:
    return [F.col("like_count").desc_nulls_last(), F.col("view_count").desc_nulls_last(),
            F.col("video_id").asc_nulls_last(), F.col("video_title").asc_nulls_last(),
            F.col("channel_title").asc_nulls_last(), F.col("category_name").asc_nulls_last()]

MOST_LIKED_COLUMNS = ["region_code", "ingestion_date", "video_id", "video_title", "channel_title",
                      "category_name", "view_count", "like_count"]


def daily_most_liked(silver: DataFrame) -> DataFrame:
    """Exactly one row per region and date: the first silver row in ``most_liked_order()``.

    The filter sits directly on ``row_number`` so Spark plans a WindowGroupLimit that
    keeps only each task's local top row before the shuffle.
    """
    w = Window.partitionBy("region_code", "ingestion_date").orderBy(*most_liked_order())
    return (silver.select(*MOST_LIKED_COLUMNS)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def latest_date(silver: DataFrame) -> DataFrame:
    """One row: the newest ingestion date in silver, NULL when silver is empty."""
    return silver.agg(F.max("ingestion_date").alias("latest_date"))
