"""Honour a deletion request: erase one channel from bronze, silver and gold.

Silver and gold of the affected dates are rebuilt from the bronze rows that stay. The
channel's own bronze rows, which tell what is affected, go last: an erasure that was
stopped finds them again when it runs once more, and leaves the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.parsing import path_date
from trendlake.operators.silver import silver_rows
from trendlake.plans import daily
from trendlake.plans.feed import SILVER_SQL_CTES
from trendlake.plans.lake import Lake, fresh_lake
from trendlake.session import cut_lineage
from trendlake.sources import sinks, tables

#: The partition of bronze items in folders that are not dates. Silver has no rows for it.
UNDATED = dt.date(1000, 1, 1)
CHANNEL_ID = "UCW9vy7Bk_0zAhxwlscaFrsH"
_GROUP = ["region_code", "ingestion_date", "category_name"]


def store_bronze(items: DataFrame, lake: Lake) -> None:
    """Store bronze items by the date of their folder."""
    sinks.replace_partitions(items.withColumn("ingestion_date", F.coalesce(path_date("source_file"), F.lit(UNDATED))),
                             lake.bronze_items)


def erase_channel(spark: SparkSession, lake: Lake, docs: DataFrame, channel_id: str) -> DataFrame:
    """Erase the channel from all tables of a lake and return what changed.

    One row per region, date and category that lost silver rows: how many, and the
    group's totals afterwards. Only the exact channel id counts; rows of other channels
    with the same title stay. Dates without the channel are not rewritten.
    """
    bronze = spark.read.parquet(lake.bronze_items)
    is_channel = F.coalesce(F.col("snippet.channelId") == channel_id, F.lit(False))
    affected = sorted(r[0] for r in bronze.where(is_channel).select("ingestion_date").distinct().collect())
    in_affected = F.col("ingestion_date").isin(affected)
    remaining = bronze.where(in_affected & ~is_channel)
    if affected:
        daily.build_silver(remaining.drop("ingestion_date"), docs, lake, affected, by_date=True)
        daily.build_gold(spark, lake, affected)

    erased = (silver_rows(bronze.where(in_affected & is_channel).drop("ingestion_date"), docs, extra=())
              .groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("erased_entries")))
    totals = daily.read_daily(spark, lake).where(in_affected)
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"t.{c}")) for c in _GROUP]
    report = cut_lineage(erased.alias("e").join(totals.alias("t"), same, "left").select(
        *[f"e.{c}" for c in _GROUP], "erased_entries", "total_views", "total_likes", "total_comments",
        F.coalesce("video_count", F.lit(0)).alias("video_count")))
    if affected:
        sinks.replace_partitions(remaining, lake.bronze_items, affected, True)
    return report


def channel_erasure(spark: SparkSession, data_dir: str, channel_id: str = CHANNEL_ID) -> DataFrame:
    """Fill a lake from the feed, erase one channel from it, and report the groups that lost entries."""
    lake = fresh_lake(spark, "channel_erasure")
    items, docs = tables.trending_items(spark, data_dir), tables.category_docs(spark, data_dir)
    store_bronze(items, lake)
    daily.rebuild_silver(spark.read.parquet(lake.bronze_items).drop("ingestion_date"), docs, lake, by_date=True)
    daily.build_gold(spark, lake, daily.silver_dates(spark, lake))
    return erase_channel(spark, lake, docs, channel_id)


CHANNEL_ERASURE_SQL = "WITH" + SILVER_SQL_CTES + f""",
marked AS (SELECT *, channel_id IS NOT DISTINCT FROM '{CHANNEL_ID}' AS gone FROM silver)
SELECT region_code, ingestion_date, category_name, count(*) FILTER (gone) AS erased_entries,
  CAST(sum(view_count) FILTER (NOT gone) AS BIGINT) AS total_views,
  CAST(sum(like_count) FILTER (NOT gone) AS BIGINT) AS total_likes,
  CAST(sum(comment_count) FILTER (NOT gone) AS BIGINT) AS total_comments,
  count(video_id) FILTER (NOT gone) AS video_count
FROM marked GROUP BY ALL HAVING count(*) FILTER (gone) > 0"""
