"""Dashboard report jobs over the gold tables derived from a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import gold, report
from trendlake.plans.daily import read_channels, read_daily, read_most_liked
from trendlake.plans.feed import SILVER_SQL_CTES, silver
from trendlake.plans.lake import Lake
from trendlake.session import cut_lineage
from trendlake.sources import tables

# Home region of the dashboard.
HOME_REGION = "PL"
# Silver columns the dashboard's gold tables read.
REPORT_COLUMNS = ["region_code", "ingestion_date", "video_id", "video_title", "channel_title", "category_name",
                  "view_count", "like_count", "comment_count"]


def _daily(spark, data_dir, reused: bool = False, region: str | None = None):
    """The daily category totals, of one region if named; materialised once when a report reads them twice.

    Each branch of a plan prunes its own columns, so Spark cannot share one computation
    between branches; a checkpointed copy (gold-sized) is read instead.
    """
    daily = gold.daily_category_performance(silver(spark, data_dir, extra=(), region=region))
    return cut_lineage(daily) if reused else daily


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: first and last date and the default range start."""
    return report.date_bounds(_daily(spark, data_dir))


def category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: sorted category names offered as filter options."""
    return report.category_options(_daily(spark, data_dir))


def snapshot_kpis(spark: SparkSession, data_dir: str, region: str = HOME_REGION) -> DataFrame:
    """KPIs of a region's newest date under the default category selection."""
    return report.snapshot_kpis(report.region_snapshot(_daily(spark, data_dir, reused=True, region=region), region))


def views_by_category(spark: SparkSession, data_dir: str, region: str = HOME_REGION) -> DataFrame:
    """Bar-chart rows of a region's newest date under the default category selection."""
    return report.views_by_category(report.region_snapshot(_daily(spark, data_dir, reused=True, region=region), region))


def top_video_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display card of every region and day's most-liked video."""
    return report.top_video_card(gold.daily_most_liked(silver(spark, data_dir, extra=())))


def views_pivot(spark: SparkSession, data_dir: str, region: str = HOME_REGION, start=None, end=None,
                categories: list[str] | None = None) -> DataFrame:
    """Date by category matrix of views over a region's selected range (default: last 8 dates)."""
    daily = _daily(spark, data_dir, reused=True, region=region)
    bounds = report.date_bounds(daily.where(F.col("region_code") == region)).collect()
    if not bounds:
        return spark.createDataFrame([], "ingestion_date date")
    end = end or bounds[0]["max_date"]
    start = start or bounds[0]["default_start"]
    series = report.views_series(daily, region, start, end, categories)
    return report.views_pivot(series)


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten channels with the most all-time views."""
    return report.channel_leaderboard(gold.channel_performance(silver(spark, data_dir, extra=())))


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot KPIs of every saved dashboard selection."""
    return report.selection_kpis(tables.dashboard_selections(spark, data_dir), _daily(spark, data_dir, reused=True))


def selection_view_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled views-over-time rows of every saved dashboard selection."""
    return report.selection_view_series(tables.dashboard_selections(spark, data_dir),
                                        _daily(spark, data_dir, reused=True))


def trend_report(spark: SparkSession, data_dir: str, region: str = HOME_REGION, start=None, end=None,
                 categories: list[str] | None = None) -> DataFrame:
    """The dashboard's five results for one selection, stacked as (section, row JSON) rows.

    Computed from the feed itself; ``stored_report`` answers from gold tables.
    """
    # Two gold tables come from the region's rows: materialise the columns they need once.
    # The leaderboard covers all regions and reads its few columns by itself.
    rows = cut_lineage(silver(spark, data_dir, extra=(), region=region).select(*REPORT_COLUMNS))
    daily = cut_lineage(gold.daily_category_performance(rows))
    channels = gold.channel_performance(silver(spark, data_dir, extra=()))
    return _stacked(report.trend_report(daily, channels, gold.daily_most_liked(rows), region, start, end, categories))


def stored_report(spark: SparkSession, lake: Lake, region: str = HOME_REGION, start=None, end=None,
                  categories: list[str] | None = None) -> DataFrame:
    """The same report from a lake's stored gold tables, as the daily jobs left them."""
    return _stacked(report.trend_report(read_daily(spark, lake), read_channels(spark, lake), read_most_liked(spark, lake),
                                        region, start, end, categories))


def _stacked(parts: dict[str, DataFrame]) -> DataFrame:
    """Named results as (section, row JSON), so one DataFrame carries the whole report."""
    stacked = None
    for name, df in parts.items():
        part = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


_W = "WITH" + SILVER_SQL_CTES + ",\n"

DATE_BOUNDS_SQL = _W + """
x AS (SELECT 1)
SELECT region_code, min(ingestion_date) AS min_date, max(ingestion_date) AS max_date,
  CAST(max(ingestion_date) - INTERVAL 7 DAY AS DATE) AS default_start FROM daily GROUP BY ALL"""

CATEGORY_OPTIONS_SQL = _W + """
n AS (SELECT DISTINCT region_code, category_name FROM daily WHERE category_name IS NOT NULL)
SELECT region_code, category_name,
  CAST(row_number() OVER (PARTITION BY region_code ORDER BY category_name COLLATE "binary") AS INTEGER) AS position
FROM n"""

SNAPSHOT_KPIS_SQL = _W + """
s AS (SELECT * FROM daily WHERE region_code = 'PL' AND category_name IS NOT NULL
      AND ingestion_date = (SELECT max(ingestion_date) FROM daily WHERE region_code = 'PL'))
SELECT max(ingestion_date) AS snapshot_date, CAST(coalesce(sum(total_views), 0) AS BIGINT) AS views,
  CAST(coalesce(sum(total_likes), 0) AS BIGINT) AS likes, CAST(coalesce(sum(video_count), 0) AS BIGINT) AS videos
FROM s HAVING count(*) > 0"""

VIEWS_BY_CATEGORY_SQL = _W + """
x AS (SELECT 1)
SELECT category_name, total_views FROM daily WHERE region_code = 'PL' AND category_name IS NOT NULL
  AND ingestion_date = (SELECT max(ingestion_date) FROM daily WHERE region_code = 'PL')"""

CHANNEL_LEADERBOARD_SQL = _W + """
c AS (SELECT channel_title, count(video_id) AS total_videos, CAST(sum(view_count) AS BIGINT) AS total_views,
        CAST(sum(like_count) AS BIGINT) AS total_likes FROM silver GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC NULLS LAST, channel_title COLLATE "binary" ASC NULLS LAST)
  AS INTEGER) AS rank, * FROM c
ORDER BY total_views DESC NULLS LAST, channel_title COLLATE "binary" ASC NULLS LAST LIMIT 10"""

SELECTION_KPIS_SQL = _W + """
newest AS (SELECT region_code, max(ingestion_date) AS newest FROM daily GROUP BY ALL),
sel AS (SELECT s.selection_id, s.region_code, coalesce(s.end_date, n.newest) AS snapshot_date, s.categories
        FROM dashboard_selections s LEFT JOIN newest n USING (region_code)),
m AS (SELECT sel.selection_id, sel.snapshot_date, d.* EXCLUDE (region_code, ingestion_date)
      FROM sel JOIN daily d ON d.region_code = sel.region_code AND d.ingestion_date = sel.snapshot_date
      WHERE CASE WHEN sel.categories IS NULL THEN d.category_name IS NOT NULL
                 WHEN len(sel.categories) = 0 THEN true
                 ELSE coalesce(list_contains(sel.categories, d.category_name), false) END)
SELECT selection_id, snapshot_date, CAST(coalesce(sum(total_views), 0) AS BIGINT) AS views,
  CAST(coalesce(sum(total_likes), 0) AS BIGINT) AS likes, CAST(coalesce(sum(video_count), 0) AS BIGINT) AS videos
FROM m GROUP BY ALL"""

SELECTION_VIEW_SERIES_SQL = _W + """
newest AS (SELECT region_code, max(ingestion_date) AS newest FROM daily GROUP BY ALL),
sel AS (SELECT s.selection_id, s.region_code, coalesce(s.end_date, n.newest) AS e,
          coalesce(s.start_date, CAST(coalesce(s.end_date, n.newest) - INTERVAL 7 DAY AS DATE)) AS b, s.categories
        FROM dashboard_selections s LEFT JOIN newest n USING (region_code)),
sl AS (SELECT sel.selection_id, d.ingestion_date, d.category_name, d.total_views
       FROM sel JOIN daily d ON d.region_code = sel.region_code AND d.ingestion_date BETWEEN sel.b AND sel.e
       WHERE d.category_name IS NOT NULL AND CASE WHEN sel.categories IS NULL THEN true
                 WHEN len(sel.categories) = 0 THEN true
                 ELSE coalesce(list_contains(sel.categories, d.category_name), false) END),
sums AS (SELECT selection_id, ingestion_date, category_name, sum(total_views) AS v FROM sl GROUP BY ALL),
grid AS (SELECT a.selection_id, a.ingestion_date, b.category_name
         FROM (SELECT DISTINCT selection_id, ingestion_date FROM sums) a
         JOIN (SELECT DISTINCT selection_id, category_name FROM sums) b USING (selection_id))
SELECT g.selection_id, g.ingestion_date, g.category_name, CAST(coalesce(s.v, 0) AS BIGINT) AS views
FROM grid g LEFT JOIN sums s USING (selection_id, ingestion_date, category_name)"""

TOP_VIDEO_CARD_SQL = _W + """
r AS (SELECT *, row_number() OVER (PARTITION BY region_code, ingestion_date ORDER BY like_count DESC NULLS LAST,
        view_count DESC NULLS LAST, video_id COLLATE "binary" ASC NULLS LAST, video_title COLLATE "binary" ASC NULLS LAST,
        channel_title COLLATE "binary" ASC NULLS LAST, category_name COLLATE "binary" ASC NULLS LAST) AS rn FROM silver)
SELECT region_code, ingestion_date, strftime(ingestion_date, '%B %d, %Y') AS date_label, video_title, channel_title,
  CASE WHEN like_count IS NOT NULL THEN format('{:,}', like_count) END AS likes_text,
  'https://video.example/watch?v=' || video_id AS watch_url
FROM r WHERE rn = 1"""
