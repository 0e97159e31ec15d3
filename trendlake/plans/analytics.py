"""Trend analytics jobs: each reads the input tables of a feed folder and returns a DataFrame.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the same tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import approx, graph, gold, series, trends
from trendlake.operators.silver import silver_rows
from trendlake.plans.feed import SILVER_SQL_CTES, WHITE_SPACE_SQL, silver
from trendlake.session import cut_lineage
from trendlake.sources import tables


def _silver(spark, data_dir, *extra):
    return silver(spark, data_dir, extra=("snapshot_time",) + tuple(extra))


def silver_dedup_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video once per region and day, from that day's last snapshot."""
    return trends.dedup_latest_snapshot(_silver(spark, data_dir)).select(
        "region_code", "ingestion_date", "video_id", "snapshot_time", "video_title", "channel_title",
        "category_name", "view_count", "like_count", "comment_count", "snapshots")


def rising_tags_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's ten fastest-rising tags per week, from the regions fetched every morning."""
    return trends.rising_tags(cut_lineage(trends.weekly_tag_videos(tables.daily_items(spark, data_dir))))


def gapless_video_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trending video's views on every day from its first to its last known count."""
    return series.gapless_views(series.known_daily_views(tables.daily_items(spark, data_dir)))


def trending_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long videos stay in a region's list, per category, counting those that have not left yet."""
    rows = silver_rows(tables.daily_items(spark, data_dir), tables.category_docs(spark, data_dir), extra=())
    return series.survival(cut_lineage(series.stays(rows)))


def video_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day view growth per region and video from each day's last snapshot."""
    return trends.video_daily_growth(trends.dedup_latest_snapshot(_silver(spark, data_dir)))


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days a video stayed in a region's trending list."""
    return trends.trending_streaks(_silver(spark, data_dir))


def new_entries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and first-time trending videos per region and day."""
    return trends.new_entries_per_day(_silver(spark, data_dir))


def dropped_out_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos that left a region's list since its previous date with rows."""
    return trends.dropped_out_videos(_silver(spark, data_dir))


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from publication to each video's first trending snapshot."""
    return trends.time_to_trend(_silver(spark, data_dir))


def category_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its region's daily trending views."""
    return trends.category_share_daily(gold.daily_category_performance(_silver(spark, data_dir)))


def rolling_category_views_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling views per region and named category."""
    return trends.rolling_category_views_7d(gold.daily_category_performance(_silver(spark, data_dir)))


def channel_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels ranked by views per region and day."""
    return trends.channel_daily_rank(_silver(spark, data_dir))


def tag_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tag frequencies per region and day."""
    return trends.tag_counts_daily(_silver(spark, data_dir))


def top_videos_per_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most-viewed distinct videos per region, day and category."""
    return trends.top_videos_per_category_day(_silver(spark, data_dir))


def region_overlap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of regions' trending sets per day."""
    return trends.region_overlap_daily(_silver(spark, data_dir))


def engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes and comments per view per region, day and category."""
    return trends.engagement_rates(_silver(spark, data_dir))


def snapshot_intraday_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views gained between a video's first and last snapshot of a day."""
    return trends.snapshot_intraday_changes(_silver(spark, data_dir))


def channel_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each channel's entries split across categories."""
    return trends.channel_category_mix(_silver(spark, data_dir))


def duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos and entries per category and length bucket."""
    return trends.duration_buckets(_silver(spark, data_dir, "duration"))


def region_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each region's trending feed per day."""
    return trends.region_daily_summary(_silver(spark, data_dir))


def cross_region_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos trending in two or more regions on the same day."""
    return trends.cross_region_videos(_silver(spark, data_dir))


def count_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive snapshots where a video's views went down."""
    return trends.count_regressions(_silver(spark, data_dir))


def channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each channel trends across regions, days and videos."""
    return trends.channel_reach(_silver(spark, data_dir))


def publish_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC publication hour of each region's trending videos."""
    return trends.publish_hour_profile(_silver(spark, data_dir))


def approx_distinct_videos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct videos per region and day."""
    return approx.approx_distinct_videos_daily(_silver(spark, data_dir))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate view-count quantiles per region and day."""
    return approx.approx_view_quantiles(_silver(spark, data_dir))


def approx_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels with the most trending entries over all history."""
    return approx.top_channels(_silver(spark, data_dir))


def tag_cooccurrence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of tags linked by appearing on the same entry."""
    return graph.tag_components(_silver(spark, data_dir))


_W = "WITH" + SILVER_SQL_CTES + ",\n"

SILVER_DEDUP_LATEST_SNAPSHOT_SQL = _W + """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region_code, ingestion_date, video_id ORDER BY
      snapshot_time DESC NULLS LAST, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
      comment_count DESC NULLS LAST, video_title ASC NULLS LAST, channel_title ASC NULLS LAST,
      category_name ASC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY region_code, ingestion_date, video_id) AS snapshots
  FROM silver WHERE video_id IS NOT NULL
)
SELECT region_code, ingestion_date, video_id, snapshot_time, video_title, channel_title, category_name,
  view_count, like_count, comment_count, snapshots FROM ranked WHERE rn = 1"""

TRENDING_STREAKS_SQL = _W + """
days AS (SELECT DISTINCT region_code, video_id, ingestion_date FROM silver WHERE video_id IS NOT NULL),
g AS (SELECT *, ingestion_date - CAST(row_number() OVER (PARTITION BY region_code, video_id
      ORDER BY ingestion_date) AS INTEGER) AS grp FROM days)
SELECT region_code, video_id, min(ingestion_date) AS streak_start, max(ingestion_date) AS streak_end,
  CAST(max(ingestion_date) - min(ingestion_date) + 1 AS INTEGER) AS days
FROM g GROUP BY region_code, video_id, grp"""

NEW_ENTRIES_PER_DAY_SQL = _W + """
days AS (SELECT DISTINCT region_code, video_id, ingestion_date FROM silver WHERE video_id IS NOT NULL),
f AS (SELECT *, min(ingestion_date) OVER (PARTITION BY region_code, video_id) AS first_date FROM days)
SELECT region_code, ingestion_date, count(*) AS videos,
  count(*) FILTER (WHERE first_date = ingestion_date) AS new_videos
FROM f GROUP BY region_code, ingestion_date"""

DROPPED_OUT_VIDEOS_SQL = _W + """
p AS (SELECT DISTINCT region_code, ingestion_date, video_id FROM silver WHERE video_id IS NOT NULL),
d AS (SELECT region_code, ingestion_date,
        lead(ingestion_date) OVER (PARTITION BY region_code ORDER BY ingestion_date) AS next_date
      FROM (SELECT DISTINCT region_code, ingestion_date FROM p))
SELECT p.region_code, d.next_date AS ingestion_date, p.video_id, p.ingestion_date AS previous_date
FROM p JOIN d USING (region_code, ingestion_date)
WHERE d.next_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p q WHERE q.region_code = p.region_code AND q.ingestion_date = d.next_date
    AND q.video_id = p.video_id)"""

TIME_TO_TREND_SQL = _W + """
r AS (SELECT *, CAST(ingestion_date AS TIMESTAMP) + to_seconds(
        CAST(substr(snapshot_time, 1, 2) AS INT) * 3600 + CAST(substr(snapshot_time, 3, 2) AS INT) * 60
        + CAST(substr(snapshot_time, 5, 2) AS INT)) AS instant
      FROM silver WHERE video_id IS NOT NULL),
f AS (SELECT video_id, min(instant) AS first_seen_at, min(publish_timestamp) AS published_at FROM r GROUP BY video_id)
SELECT f.video_id, f.first_seen_at,
  (SELECT min(region_code) FROM r WHERE r.video_id = f.video_id AND r.instant = f.first_seen_at) AS first_region,
  f.published_at,
  (epoch_us(f.first_seen_at) - epoch_us(f.published_at)) / 3600000000.0 AS hours_to_trend
FROM f"""

CATEGORY_SHARE_DAILY_SQL = _W + """
v AS (SELECT region_code, ingestion_date, category_name, coalesce(total_views, 0) AS views FROM daily)
SELECT region_code, ingestion_date, category_name, views,
  CASE WHEN sum(views) OVER w <> 0 THEN views / sum(views) OVER w END AS share
FROM v WINDOW w AS (PARTITION BY region_code, ingestion_date)"""

ROLLING_CATEGORY_VIEWS_7D_SQL = _W + """
n AS (SELECT * FROM daily WHERE category_name IS NOT NULL)
SELECT a.region_code, a.category_name, a.ingestion_date,
  CAST(sum(coalesce(b.total_views, 0)) AS BIGINT) AS views_7d, CAST(count(*) AS INTEGER) AS days_present
FROM n a JOIN n b ON a.region_code = b.region_code AND a.category_name = b.category_name
  AND b.ingestion_date BETWEEN a.ingestion_date - 6 AND a.ingestion_date
GROUP BY a.region_code, a.category_name, a.ingestion_date"""

CHANNEL_DAILY_RANK_SQL = _W + """
c AS (SELECT region_code, ingestion_date, channel_title, CAST(sum(view_count) AS BIGINT) AS views,
        count(*) AS entries FROM silver WHERE channel_title IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY region_code, ingestion_date ORDER BY views DESC NULLS LAST) AS INTEGER) AS rank
FROM c"""

TOP_VIDEOS_PER_CATEGORY_DAY_SQL = _W + """
m AS (SELECT region_code, ingestion_date, category_name, video_id, max(view_count) AS max_views
      FROM silver WHERE video_id IS NOT NULL AND view_count IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region_code, ingestion_date, category_name
        ORDER BY max_views DESC, video_id) AS INTEGER) AS position FROM m)
SELECT region_code, ingestion_date, category_name, position, video_id, max_views FROM r WHERE position <= 3"""

REGION_OVERLAP_DAILY_SQL = _W + """
p AS (SELECT DISTINCT ingestion_date, region_code, video_id FROM silver WHERE video_id IS NOT NULL),
s AS (SELECT ingestion_date, region_code, count(*) AS n FROM p GROUP BY ALL),
pr AS (SELECT a.ingestion_date, a.region_code AS region_a, b.region_code AS region_b, count(*) AS shared
       FROM p a JOIN p b ON a.ingestion_date = b.ingestion_date AND a.video_id = b.video_id
         AND a.region_code < b.region_code GROUP BY ALL)
SELECT pr.ingestion_date, region_a, region_b, shared, sa.n + sb.n - shared AS union_size,
  shared / (sa.n + sb.n - shared) AS jaccard
FROM pr JOIN s sa ON sa.ingestion_date = pr.ingestion_date AND sa.region_code = region_a
JOIN s sb ON sb.ingestion_date = pr.ingestion_date AND sb.region_code = region_b"""

ENGAGEMENT_RATES_SQL = _W + """
q AS (SELECT *, view_count > 0 AND like_count IS NOT NULL AS lk,
        view_count > 0 AND comment_count IS NOT NULL AS cm FROM silver)
SELECT region_code, ingestion_date, category_name,
  sum(like_count) FILTER (WHERE lk) / sum(view_count) FILTER (WHERE lk) AS like_rate,
  sum(comment_count) FILTER (WHERE cm) / sum(view_count) FILTER (WHERE cm) AS comment_rate,
  count(*) FILTER (WHERE lk) AS rated_rows
FROM q GROUP BY ALL"""

SNAPSHOT_INTRADAY_CHANGES_SQL = _W + """
t AS (SELECT region_code, ingestion_date, video_id, snapshot_time, max(view_count) AS views
      FROM silver WHERE video_id IS NOT NULL AND view_count IS NOT NULL AND snapshot_time IS NOT NULL
      GROUP BY ALL),
d AS (SELECT region_code, ingestion_date, video_id, count(*) AS times, min(snapshot_time) AS first_time,
        max(snapshot_time) AS last_time, arg_min(views, snapshot_time) AS first_views,
        arg_max(views, snapshot_time) AS last_views FROM t GROUP BY ALL)
SELECT region_code, ingestion_date, video_id, first_time, last_time, first_views, last_views,
  last_views - first_views AS gain FROM d WHERE times >= 2"""

CHANNEL_CATEGORY_MIX_SQL = _W + """
c AS (SELECT channel_title, category_name, count(*) AS entries FROM silver
      WHERE channel_title IS NOT NULL GROUP BY ALL)
SELECT *, entries / sum(entries) OVER (PARTITION BY channel_title) AS share FROM c"""

DURATION_BUCKETS_SQL = _W + """
s AS (SELECT *, CASE WHEN duration = 'P0D' THEN 0
        WHEN regexp_full_match(duration, 'PT([0-9]+H)?([0-9]+M)?([0-9]+S)?') AND duration <> 'PT' THEN
          coalesce(TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)H', 1), '') AS BIGINT), 0) * 3600
          + coalesce(TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)M', 1), '') AS BIGINT), 0) * 60
          + coalesce(TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)S', 1), '') AS BIGINT), 0)
        END AS secs FROM silver),
b AS (SELECT *, CASE WHEN secs IS NULL THEN 'unknown' WHEN secs = 0 THEN 'zero'
        WHEN secs < 60 THEN 'under_1m' WHEN secs < 240 THEN '1_4m' WHEN secs < 1200 THEN '4_20m'
        WHEN secs < 3600 THEN '20_60m' ELSE 'over_1h' END AS bucket FROM s)
SELECT category_name, bucket, count(DISTINCT video_id) AS videos, count(*) AS entries FROM b GROUP BY ALL"""

REGION_DAILY_SUMMARY_SQL = _W + """
x AS (SELECT 1)
SELECT region_code, ingestion_date, count(DISTINCT snapshot_time) AS snapshots, count(*) AS entries,
  count(DISTINCT video_id) AS distinct_videos, count(DISTINCT channel_title) AS distinct_channels,
  CAST(sum(view_count) AS BIGINT) AS total_views, count(*) FILTER (WHERE category_name IS NULL) AS null_categories
FROM silver GROUP BY ALL"""

CROSS_REGION_VIDEOS_SQL = _W + """
x AS (SELECT 1)
SELECT ingestion_date, video_id, count(DISTINCT region_code) AS regions,
  list_sort(list_distinct(list(region_code))) AS region_list, count(*) AS entries
FROM silver WHERE video_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT region_code) >= 2"""

COUNT_REGRESSIONS_SQL = _W + """
r AS (SELECT *, CAST(ingestion_date AS TIMESTAMP) + to_seconds(
        CAST(substr(snapshot_time, 1, 2) AS INT) * 3600 + CAST(substr(snapshot_time, 3, 2) AS INT) * 60
        + CAST(substr(snapshot_time, 5, 2) AS INT)) AS instant
      FROM silver WHERE video_id IS NOT NULL),
v AS (SELECT region_code, video_id, instant, max(view_count) AS views FROM r WHERE instant IS NOT NULL
      GROUP BY ALL HAVING max(view_count) IS NOT NULL),
l AS (SELECT *, lag(instant) OVER w AS prev_at, lag(views) OVER w AS prev_views FROM v
      WINDOW w AS (PARTITION BY region_code, video_id ORDER BY instant))
SELECT region_code, video_id, prev_at, instant AS at, prev_views, views FROM l WHERE views < prev_views"""

VIDEO_DAILY_GROWTH_SQL = _W + """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region_code, ingestion_date, video_id ORDER BY
      snapshot_time DESC NULLS LAST, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
      comment_count DESC NULLS LAST, video_title ASC NULLS LAST, channel_title ASC NULLS LAST,
      category_name ASC NULLS LAST) AS rn
  FROM silver WHERE video_id IS NOT NULL),
l AS (SELECT region_code, ingestion_date, video_id, view_count FROM ranked WHERE rn = 1)
SELECT region_code, ingestion_date, video_id, view_count,
  lag(ingestion_date) OVER w AS prev_date, lag(view_count) OVER w AS prev_views,
  view_count - lag(view_count) OVER w AS views_gain
FROM l WINDOW w AS (PARTITION BY region_code, video_id ORDER BY ingestion_date)"""

RISING_TAGS_WEEKLY_SQL = r"""
WITH i AS (
  SELECT split_part(source_file, '/', 1) AS region_code, id, snippet.tags AS tags, CAST(date_trunc('week',
    try_strptime(NULLIF(regexp_extract(source_file, '^([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 2), ''), '%Y-%m-%d')) AS DATE) AS week_start
  FROM daily_items WHERE id IS NOT NULL),
v AS (SELECT region_code, week_start, count(DISTINCT id) AS n FROM i WHERE week_start IS NOT NULL GROUP BY ALL),
u AS (SELECT region_code, week_start, id, unnest(tags) AS t FROM i WHERE week_start IS NOT NULL),
l AS (SELECT region_code, week_start, id, lower(trim(t, """ + WHITE_SPACE_SQL + r""")) AS tag FROM u WHERE t IS NOT NULL),
w AS (SELECT region_code, week_start, tag, count(DISTINCT id) AS n FROM l WHERE tag <> '' GROUP BY region_code, week_start, tag),
g AS (SELECT w.region_code, w.week_start, w.tag, w.n AS videos, coalesce(p.n, 0) AS previous_videos,
        w.n * pv.n - coalesce(p.n, 0) * v.n AS more, v.n * pv.n AS whole
      FROM w JOIN v USING (region_code, week_start)
      JOIN v pv ON pv.region_code = w.region_code AND pv.week_start = w.week_start - 7
      LEFT JOIN w p ON p.region_code = w.region_code AND p.week_start = w.week_start - 7 AND p.tag = w.tag),
r AS (SELECT *, row_number() OVER (PARTITION BY region_code, week_start
        ORDER BY more DESC, videos DESC, tag COLLATE "binary") AS position FROM g WHERE more > 0)
SELECT region_code, week_start, CAST(position AS INTEGER) AS position, tag, videos, previous_videos, more / whole AS gain
FROM r WHERE position <= 10"""

TAG_COUNTS_DAILY_SQL = _W + r"""
numbered AS (SELECT *, row_number() OVER () AS rid FROM silver WHERE tags IS NOT NULL),
raw AS (SELECT rid, region_code, ingestion_date, video_id, unnest(tags) AS t FROM numbered),
norm AS (SELECT DISTINCT rid, region_code, ingestion_date, video_id,
           lower(trim(t, """ + WHITE_SPACE_SQL + r""")) AS tag FROM raw
         WHERE t IS NOT NULL)
SELECT region_code, ingestion_date, tag, count(*) AS entries, count(DISTINCT video_id) AS videos
FROM norm WHERE tag <> '' GROUP BY ALL"""

CHANNEL_REACH_SQL = _W + """
x AS (SELECT 1)
SELECT channel_title, count(DISTINCT region_code) AS regions, count(DISTINCT ingestion_date) AS days,
  count(DISTINCT video_id) AS videos, count(*) AS entries, min(ingestion_date) AS first_date,
  max(ingestion_date) AS last_date
FROM silver WHERE channel_title IS NOT NULL GROUP BY ALL"""

PUBLISH_HOUR_PROFILE_SQL = _W + """
f AS (SELECT region_code, video_id, min(publish_timestamp) AS published FROM silver
      WHERE video_id IS NOT NULL AND publish_timestamp IS NOT NULL GROUP BY ALL)
SELECT region_code, CAST(floor((epoch(published)::BIGINT % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS publish_hour,
  count(*) AS videos
FROM f GROUP BY ALL"""

# The same rules over the regions fetched every morning.
_DAILY_W = _W.replace("FROM trending_items", "FROM daily_items")

GAPLESS_VIDEO_VIEWS_SQL = _DAILY_W + """
ranked AS (SELECT *, row_number() OVER (PARTITION BY region_code, ingestion_date, video_id
    ORDER BY snapshot_time DESC NULLS LAST, view_count DESC NULLS LAST) AS rn FROM silver WHERE video_id IS NOT NULL),
known AS (SELECT region_code, video_id, ingestion_date AS d, view_count AS v FROM ranked WHERE rn = 1 AND view_count >= 0),
days AS (SELECT region_code, video_id, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS view_date
  FROM known GROUP BY region_code, video_id),
sides AS (SELECT *, (SELECT max_by(k, k.d) FROM known k WHERE k.region_code = days.region_code
      AND k.video_id = days.video_id AND k.d <= days.view_date) AS a,
    (SELECT min_by(k, k.d) FROM known k WHERE k.region_code = days.region_code
      AND k.video_id = days.video_id AND k.d >= days.view_date) AS b FROM days)
SELECT region_code, video_id, view_date,
  CASE WHEN a.d = view_date THEN CAST(a.v AS DOUBLE)
    ELSE a.v + CAST((b.v - a.v) * (view_date - a.d) AS DOUBLE) / (b.d - a.d) END AS views,
  a.d <> view_date AS filled
FROM sides"""

TRENDING_SURVIVAL_SQL = _DAILY_W + """
span AS (SELECT region_code, min(ingestion_date) AS lo, max(ingestion_date) AS hi FROM silver GROUP BY ALL),
stay AS (SELECT region_code, category_name, video_id, min(ingestion_date) AS a, max(ingestion_date) AS b
  FROM silver WHERE video_id IS NOT NULL GROUP BY ALL),
fair AS (SELECT region_code, category_name, b - a + 1 AS n, b < hi AS over FROM stay JOIN span USING (region_code) WHERE a > lo),
days AS (SELECT DISTINCT region_code, category_name, n FROM fair WHERE over),
risk AS (SELECT d.region_code, d.category_name, d.n, count(*) AS at_risk, count(*) FILTER (f.over AND f.n = d.n) AS ended
  FROM days d JOIN fair f ON f.region_code = d.region_code AND f.category_name IS NOT DISTINCT FROM d.category_name AND f.n >= d.n
  GROUP BY ALL)
SELECT region_code, category_name, CAST(n AS INTEGER) AS day, at_risk, ended,
  product(1 - ended / at_risk) OVER (PARTITION BY region_code, category_name ORDER BY n) AS survival
FROM risk"""
