"""Lazy silver and gold views over the feed's input tables.

The report and analytics jobs start from these. Nothing is materialised: each job's
projection reaches the Parquet scan, so only the nested fields it needs are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.parsing import WHITE_SPACE, path_date, path_region
from trendlake.operators import gold
from trendlake.operators.silver import silver_rows
from trendlake.sources import tables


def run_clock() -> dt.datetime:
    """The run's clock: one value stamped on every row a run writes.

    Time-zone aware, so it is the same instant whatever the session time zone.
    """
    return dt.datetime.now(dt.timezone.utc)


def items_of_dates(items: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """The bronze items of ``dates``, found without reading the rest of the table.

    The date is part of the path, behind the region. One scan of the path column finds
    the regions of those dates; a range of paths per region then reaches the Parquet
    scan, which skips row groups by it.
    """
    wanted = sorted(set(dates))
    if not wanted:
        return items.where(F.lit(False))
    path, on_dates = F.col("source_file"), path_date("source_file").isin(wanted)
    regions = items.where(on_dates).select(path_region("source_file")).distinct().collect()
    reach = F.lit(False)
    for (region,) in regions:
        # "0" is the character after "/", so it ends the range of the last date's folder.
        reach = reach | ((path >= f"{region}/{wanted[0]}/") & (path < f"{region}/{wanted[-1]}0"))
    return items.where(reach & on_dates)


def silver(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ("snapshot_time",),
           processed_at: dt.datetime | None = None, region: str | None = None) -> DataFrame:
    """Silver rows of every dated bronze item, or of one region's, computed from the input tables."""
    items = tables.trending_items(spark, data_dir)
    if region is not None:
        items = items.where(F.col("source_file").startswith(f"{region}/"))
    docs = tables.category_docs(spark, data_dir)
    return silver_rows(items, docs, processed_at or run_clock(), extra)


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily category totals over all silver rows."""
    return gold.daily_category_performance(silver(spark, data_dir, extra=()))


def newest_day_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each category did in each region on the newest ingestion date of the feed.

    The newest date is found over all regions, then only that date's rows are read,
    enriched and aggregated; repeats are counted every time they occur.
    """
    items = tables.trending_items(spark, data_dir)
    newest = items.agg(F.max(path_date("source_file"))).collect()[0][0]
    day = silver_rows(items_of_dates(items, [newest] if newest else []), tables.category_docs(spark, data_dir),
                      run_clock(), extra=())
    return gold.daily_category_performance(day).select(
        "region_code", "ingestion_date", "category_name", "total_views", "total_likes",
        "total_comments", "video_count")


# The white-space characters trimmed from tags and titles, as a DuckDB string expression.
WHITE_SPACE_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITE_SPACE)

# Silver in DuckDB SQL over the input tables, used by the tests as an independent
# statement of the rules: dated folders only, strict integer and instant parsing,
# exact-id category names per region with duplicate ids multiplying rows.
SILVER_SQL_CTES = r"""
dated_items AS (
  SELECT *,
    NULLIF(regexp_extract(source_file, '^([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 1), '') AS region_code,
    try_strptime(NULLIF(regexp_extract(source_file, '^([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 2), ''),
                 '%Y-%m-%d')::DATE AS ingestion_date,
    NULLIF(regexp_extract(source_file, '/trending_videos_([0-9]{6})\.json$', 1), '') AS snapshot_time
  FROM trending_items
),
category_dim AS (
  SELECT region_code, c.id AS category_id, c.snippet.title AS category_name
  FROM (SELECT region_code, unnest(items) AS c FROM category_docs)
),
silver AS (
  SELECT d.region_code, d.ingestion_date, d.id AS video_id, d.snippet.title AS video_title,
    CASE WHEN regexp_full_match(d.snippet.publishedAt,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})')
      THEN TRY_CAST(d.snippet.publishedAt AS TIMESTAMPTZ) END AS publish_timestamp,
    d.snippet.channelTitle AS channel_title, d.snippet.categoryId AS category_id, d.snippet.tags AS tags,
    CASE WHEN regexp_full_match(trim(d.statistics.viewCount), '[+-]?[0-9]+')
      THEN TRY_CAST(trim(d.statistics.viewCount) AS BIGINT) END AS view_count,
    CASE WHEN regexp_full_match(trim(d.statistics.likeCount), '[+-]?[0-9]+')
      THEN TRY_CAST(trim(d.statistics.likeCount) AS BIGINT) END AS like_count,
    CASE WHEN regexp_full_match(trim(d.statistics.commentCount), '[+-]?[0-9]+')
      THEN TRY_CAST(trim(d.statistics.commentCount) AS BIGINT) END AS comment_count,
    c.category_name, d.snapshot_time, d.source_file, d.snippet.channelId AS channel_id,
    d.contentDetails.duration AS duration
  FROM dated_items d
  LEFT JOIN category_dim c ON c.region_code = d.region_code AND c.category_id = d.snippet.categoryId
  WHERE d.ingestion_date IS NOT NULL
),
daily AS (
  SELECT region_code, ingestion_date, category_name,
    CAST(sum(view_count) AS BIGINT) AS total_views, CAST(sum(like_count) AS BIGINT) AS total_likes,
    CAST(sum(comment_count) AS BIGINT) AS total_comments, count(video_id) AS video_count
  FROM silver GROUP BY ALL
)"""

NEWEST_DAY_CATEGORY_PERFORMANCE_SQL = "WITH" + SILVER_SQL_CTES + """
SELECT * FROM daily WHERE ingestion_date = (SELECT max(ingestion_date) FROM silver)"""
