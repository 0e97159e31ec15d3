"""The daily batch jobs that maintain silver and gold, and their rerunnable variants.

* ``build_silver``: bronze items of the chosen dates (default: the newest valid dated
  snapshot folder of the listing) to silver, replacing exactly those dates.
* ``build_gold``: silver's newest date (or the chosen dates) to both daily gold tables,
  and all of silver to the all-time channel table.
* ``backfill_late_dates``: both of the above for the dates that received late files.

Every write replaces whole date partitions, so a rerun after a stop converges to the
same tables; dates not named are never touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.functions.parsing import path_date, valid_date
from trendlake.operators import gold, quality
from trendlake.operators.silver import published, silver_rows
from trendlake.plans.feed import SILVER_SQL_CTES, items_of_dates, run_clock
from trendlake.plans.lake import Lake, fresh_lake
from trendlake.sources import bronze as bronze_files
from trendlake.sources import sinks, tables


class NoSnapshot(RuntimeError):
    """The bronze listing holds no valid dated snapshot file."""


def newest_bronze_date(listing: DataFrame) -> dt.date:
    """Newest valid dated folder with a snapshot file, over all regions; fails when none."""
    row = quality.bronze_latest_date(listing).agg(F.max("latest_date")).collect()[0][0]
    if row is None:
        raise NoSnapshot("no REGION/yyyy-MM-dd/trending_videos_HHMMSS.json path in the bronze listing")
    return row


def newest_lines_date(listing: DataFrame) -> dt.date:
    """Newest date folder of a JSON Lines layout, from file names alone; fails when there is none."""
    folder = F.regexp_extract("path", r"(?:^|/)ingestion_date=([^/]+)/", 1)
    newest = listing.agg(F.max(valid_date(folder))).collect()[0][0]
    if newest is None:
        raise NoSnapshot("no ingestion_date=yyyy-MM-dd folder in the bronze listing")
    return newest


def build_silver(items: DataFrame, docs: DataFrame, lake: Lake, dates: Iterable,
                 processed_at: dt.datetime | None = None, by_date: bool = False) -> DataFrame:
    """Replace the silver partitions of ``dates`` with those dates' bronze items.

    A named date without items is emptied; the returned frame reads the written rows back.
    ``by_date`` says that the items come from a table partitioned by their date.
    """
    wanted = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates})
    day_items = items.where(path_date("source_file").isin(wanted))
    rows = silver_rows(day_items, docs, processed_at or run_clock())
    sinks.replace_partitions(rows, lake.silver, wanted, by_date)
    return read_silver(items.sparkSession, lake).where(F.col("ingestion_date").isin(wanted))


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """The silver table with its snapshot time, typed empty when it does not exist yet."""
    return tables.read_table(spark, lake.silver, schemas.SILVER_STORED, missing_ok=True)


def rebuild_silver(items: DataFrame, docs: DataFrame, lake: Lake,
                   processed_at: dt.datetime | None = None, by_date: bool = False) -> DataFrame:
    """Silver for every dated bronze item: each date present is replaced, dates gone from bronze are emptied.

    ``by_date`` says that the items come from a table partitioned by their date.
    """
    spark = items.sparkSession
    before = silver_dates(spark, lake)
    rows = silver_rows(items, docs, processed_at or run_clock())
    present = sinks.replace_partitions(rows, lake.silver, None, by_date)
    gone = set(before) - set(present)
    if gone:
        sinks.replace_partitions(rows.where(F.lit(False)), lake.silver, gone)
    return read_silver(spark, lake)


def silver_dates(spark: SparkSession, lake: Lake) -> list[dt.date]:
    """The dates that have silver rows."""
    return sorted(r[0] for r in read_silver(spark, lake).select("ingestion_date").distinct().collect())


def build_gold(spark: SparkSession, lake: Lake, dates: Iterable | None = None) -> DataFrame:
    """Refresh both daily gold tables for silver's newest date (or ``dates``) and all channels.

    Returns the daily category rows of the refreshed dates; empty silver writes nothing.
    """
    silver = read_silver(spark, lake)
    if dates is None:
        newest = silver.agg(F.max("ingestion_date")).collect()[0][0]
        if newest is None:
            return spark.createDataFrame([], schemas.DAILY_CATEGORY_PERFORMANCE)
        wanted = [newest]
    else:
        wanted = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates})
    day = silver.where(F.col("ingestion_date").isin(wanted))
    sinks.replace_partitions(gold.daily_category_performance(day), lake.daily, wanted)
    sinks.replace_partitions(gold.daily_most_liked(day), lake.most_liked, wanted)
    sinks.overwrite_table(gold.channel_performance(silver), lake.channels)
    return read_daily(spark, lake).where(F.col("ingestion_date").isin(wanted))


def read_daily(spark: SparkSession, lake: Lake) -> DataFrame:
    return tables.read_table(spark, lake.daily, schemas.DAILY_CATEGORY_PERFORMANCE, missing_ok=True)


def read_most_liked(spark: SparkSession, lake: Lake) -> DataFrame:
    return tables.read_table(spark, lake.most_liked, schemas.DAILY_MOST_LIKED_VIDEO, missing_ok=True)


def read_channels(spark: SparkSession, lake: Lake) -> DataFrame:
    return tables.read_table(spark, lake.channels, schemas.CHANNEL_PERFORMANCE, missing_ok=True)


def late_dates(items: DataFrame) -> list[dt.date]:
    """Dates that received at least one file landing more than a day after its run."""
    return sorted(r[0] for r in quality.late_landed_files(items).select("ingestion_date").distinct().collect())


def backfill_late_dates(items: DataFrame, docs: DataFrame, lake: Lake) -> DataFrame:
    """Reprocess the late dates through silver and both daily gold tables; recompute channels."""
    dates = late_dates(items)
    if not dates:
        return items.sparkSession.createDataFrame([], schemas.DAILY_CATEGORY_PERFORMANCE)
    build_silver(items_of_dates(items, dates), docs, lake, dates)
    return build_gold(items.sparkSession, lake, dates)


def storage_to_silver(spark: SparkSession, bronze_root: str, docs: DataFrame, lake: Lake,
                      dates: Iterable | None = None, layout: str = "arrays") -> DataFrame:
    """Daily job on bronze storage: silver for the newest dated snapshot folder (or ``dates``).

    ``layout`` is ``arrays`` (one JSON array per run) or ``lines`` (JSON Lines folders).
    """
    if layout not in ("arrays", "lines"):
        raise ValueError(f"unknown bronze layout {layout!r}")
    if dates is None:
        listing = bronze_files.list_bronze(spark, bronze_root)
        dates = [newest_bronze_date(listing) if layout == "arrays" else newest_lines_date(listing)]
    read = bronze_files.read_snapshot_arrays if layout == "arrays" else bronze_files.read_snapshot_lines
    return build_silver(read(spark, bronze_root, dates), docs, lake, dates)


# Jobs on a feed folder, each writing a fresh lake under the shared folder.

def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver for every ingestion date from the landed bronze items."""
    lake = fresh_lake(spark, "silver_rebuild")
    rebuild_silver(tables.trending_items(spark, data_dir), tables.category_docs(spark, data_dir), lake)
    return published(read_silver(spark, lake))


def bronze_to_silver(spark: SparkSession, data_dir: str, dates: Iterable | None = None) -> DataFrame:
    """Daily job: silver for the newest bronze date (or ``dates``), replacing those dates."""
    lake = fresh_lake(spark, "bronze_to_silver")
    if dates is None:
        dates = [newest_bronze_date(tables.bronze_listing(spark, data_dir))]
    dates = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates]
    items = items_of_dates(tables.trending_items(spark, data_dir), dates)
    return published(build_silver(items, tables.category_docs(spark, data_dir), lake, dates))


def silver_to_gold(spark: SparkSession, data_dir: str, dates: Iterable | None = None) -> DataFrame:
    """Daily job: silver of the feed, then both daily gold tables for its newest date and all channels."""
    lake = fresh_lake(spark, "silver_to_gold")
    rebuild_silver(tables.trending_items(spark, data_dir), tables.category_docs(spark, data_dir), lake)
    return build_gold(spark, lake, dates)


def late_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the dates with late files in a lake that was filled before those files landed."""
    lake = fresh_lake(spark, "late_date_backfill")
    items, docs = tables.trending_items(spark, data_dir), tables.category_docs(spark, data_dir)
    late = quality.late_landed_files(items).select("source_file")
    rebuild_silver(items.join(late, "source_file", "left_anti"), docs, lake)
    build_gold(spark, lake, silver_dates(spark, lake))
    return backfill_late_dates(items, docs, lake)


def _feed_silver(spark, data_dir):
    return silver_rows(tables.trending_items(spark, data_dir), tables.category_docs(spark, data_dir), run_clock())


def daily_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily category totals over all silver rows, written partitioned by date."""
    lake = fresh_lake(spark, "daily_category_performance")
    daily = gold.daily_category_performance(_feed_silver(spark, data_dir))
    sinks.replace_partitions(daily, lake.daily)
    return read_daily(spark, lake)


def daily_most_liked_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold most-liked entry per region and date, written partitioned by date."""
    lake = fresh_lake(spark, "daily_most_liked_video")
    sinks.replace_partitions(gold.daily_most_liked(_feed_silver(spark, data_dir)), lake.most_liked)
    return read_most_liked(spark, lake)


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold all-time channel totals, overwriting the whole table."""
    lake = fresh_lake(spark, "channel_performance")
    sinks.overwrite_table(gold.channel_performance(_feed_silver(spark, data_dir)), lake.channels)
    return read_channels(spark, lake)


def latest_ingestion_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest ingestion date in silver; NULL when there is none.

    The category join never removes a row, so the newest silver date is the newest
    valid dated folder of the items: only the path column is scanned.
    """
    items = tables.trending_items(spark, data_dir)
    return items.agg(F.max(path_date("source_file")).alias("latest_date"))


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows that break basic rules, with reasons, written to the quarantine table beside silver."""
    lake = fresh_lake(spark, "bronze_quarantine")
    return quarantine_and_silver(tables.trending_items(spark, data_dir), tables.category_docs(spark, data_dir), lake)


def quarantine_and_silver(items: DataFrame, docs: DataFrame, lake: Lake) -> DataFrame:
    """Write the quarantine table and silver; silver follows its own rules and loses no row to quarantine."""
    sinks.overwrite_table(quality.quarantine(items), lake.quarantine)
    rebuild_silver(items, docs, lake)
    return items.sparkSession.read.parquet(lake.quarantine)


LATEST_INGESTION_DATE_SQL = r"""
SELECT max(try_strptime(NULLIF(regexp_extract(source_file, '^([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 2), ''),
                        '%Y-%m-%d')::DATE) AS latest_date
FROM trending_items"""

_W = "WITH" + SILVER_SQL_CTES + ",\n"

DAILY_CATEGORY_PERFORMANCE_SQL = _W + """
x AS (SELECT 1)
SELECT * FROM daily"""

SILVER_TO_GOLD_SQL = _W + """
x AS (SELECT 1)
SELECT * FROM daily WHERE ingestion_date = (SELECT max(ingestion_date) FROM silver)"""

CHANNEL_PERFORMANCE_SQL = _W + """
x AS (SELECT 1)
SELECT channel_title, count(video_id) AS total_videos, CAST(sum(view_count) AS BIGINT) AS total_views,
  CAST(sum(like_count) AS BIGINT) AS total_likes FROM silver GROUP BY ALL"""

DAILY_MOST_LIKED_VIDEO_SQL = _W + """
r AS (SELECT *, row_number() OVER (PARTITION BY region_code, ingestion_date ORDER BY like_count DESC NULLS LAST,
        view_count DESC NULLS LAST, video_id COLLATE "binary" ASC NULLS LAST, video_title COLLATE "binary" ASC NULLS LAST,
        channel_title COLLATE "binary" ASC NULLS LAST, category_name COLLATE "binary" ASC NULLS LAST) AS rn FROM silver)
SELECT region_code, ingestion_date, video_id, video_title, channel_title, category_name, view_count, like_count
FROM r WHERE rn = 1"""

LATE_DATE_BACKFILL_SQL = _W + r"""
late AS (
  SELECT DISTINCT ingestion_date FROM (
    SELECT ingestion_date, snapshot_time, max(landed_at) AS landed_at FROM dated_items
    WHERE snapshot_time IS NOT NULL
      AND regexp_full_match(source_file, '[^/]+/[^/]+/trending_videos_[0-9]{6}\.json')
    GROUP BY source_file, ingestion_date, snapshot_time)
  WHERE epoch_us(landed_at) - epoch_us(CAST(ingestion_date AS TIMESTAMP) + to_seconds(
      CAST(substr(snapshot_time, 1, 2) AS INT) * 3600 + CAST(substr(snapshot_time, 3, 2) AS INT) * 60
      + CAST(substr(snapshot_time, 5, 2) AS INT))) > 24 * 3600000000)
SELECT * FROM daily WHERE ingestion_date IN (SELECT ingestion_date FROM late)"""

BRONZE_QUARANTINE_SQL = r"""
WITH c AS (
  SELECT source_file, etag, id AS video_id, [
    CASE WHEN try_strptime(NULLIF(regexp_extract(source_file, '^([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 2), ''),
                           '%Y-%m-%d') IS NULL THEN 'bad_folder' END,
    CASE WHEN id IS NULL THEN 'no_id' END,
    CASE WHEN snippet IS NULL THEN 'no_snippet' END,
    CASE WHEN statistics IS NULL THEN 'no_statistics' END,
    CASE WHEN statistics.viewCount IS NOT NULL AND NOT coalesce(regexp_full_match(trim(statistics.viewCount), '[+-]?[0-9]+')
      AND TRY_CAST(trim(statistics.viewCount) AS BIGINT) >= 0, false) THEN 'bad_view_count' END,
    CASE WHEN statistics.likeCount IS NOT NULL AND NOT coalesce(regexp_full_match(trim(statistics.likeCount), '[+-]?[0-9]+')
      AND TRY_CAST(trim(statistics.likeCount) AS BIGINT) >= 0, false) THEN 'bad_like_count' END,
    CASE WHEN statistics.commentCount IS NOT NULL AND NOT coalesce(regexp_full_match(trim(statistics.commentCount), '[+-]?[0-9]+')
      AND TRY_CAST(trim(statistics.commentCount) AS BIGINT) >= 0, false) THEN 'bad_comment_count' END,
    CASE WHEN snippet.publishedAt IS NOT NULL AND NOT coalesce(regexp_full_match(snippet.publishedAt,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})')
      AND TRY_CAST(snippet.publishedAt AS TIMESTAMPTZ) IS NOT NULL, false) THEN 'bad_published_at' END
  ] AS flags FROM trending_items)
SELECT source_file, etag, video_id, list_sort(list_distinct(list_filter(flags, lambda x: x IS NOT NULL))) AS reasons
FROM c WHERE len(list_filter(flags, lambda x: x IS NOT NULL)) > 0"""
