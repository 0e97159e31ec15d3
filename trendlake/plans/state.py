"""Jobs that maintain tables incrementally instead of recomputing them from all of history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.parsing import snapshot_instant
from trendlake.operators import state
from trendlake.operators.trends import versions_from_rows
from trendlake.plans.feed import SILVER_SQL_CTES, silver
from trendlake.plans.lake import Lake, fresh_lake
from trendlake.session import cut_lineage
from trendlake.sources import sinks, tables

_PARTIALS = [T.StructField(c, T.LongType()) for c in state.PARTIALS]
CONTRIBUTIONS = T.StructType([T.StructField("channel_title", T.StringType()), *_PARTIALS,
                              T.StructField("ingestion_date", T.DateType())])
CHANNEL_MONTHS = T.StructType([T.StructField("channel_title", T.StringType()), *_PARTIALS,
                               T.StructField("month", T.DateType())])
CHANNEL_TOTALS = T.StructType([
    T.StructField("channel_title", T.StringType()), T.StructField("total_videos", T.LongType()),
    T.StructField("total_views", T.LongType()), T.StructField("total_likes", T.LongType()),
    T.StructField("part", T.IntegerType()),
])

VIDEO_STATE = T.StructType([
    T.StructField("video_id", T.StringType()), T.StructField("region_code", T.StringType()),
    T.StructField("video_title", T.StringType()), T.StructField("channel_title", T.StringType()),
    T.StructField("view_count", T.LongType()), T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()), T.StructField("first_seen_at", T.TimestampType()),
    T.StructField("last_seen_at", T.TimestampType()), T.StructField("regions", T.ArrayType(T.StringType())),
    T.StructField("part", T.IntegerType()),
])

TITLE_OBSERVATIONS = T.StructType([
    T.StructField("video_id", T.StringType()), T.StructField("instant", T.TimestampType()),
    T.StructField("video_title", T.StringType()), T.StructField("ingestion_date", T.DateType()),
    T.StructField("part", T.IntegerType()),
])

TITLE_HISTORY = T.StructType([
    T.StructField("video_id", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("video_title", T.StringType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("part", T.IntegerType()),
])


def _parts_in(rows: DataFrame) -> list[int]:
    """The parts that rows fall into: at most as many as the lake has."""
    return sorted(r[0] for r in rows.select("part").distinct().collect())


def merge_channel_dates(silver_rows: DataFrame, lake: Lake, dates: Iterable[dt.date]) -> DataFrame:
    """Merge ``dates`` into the stored channel totals, replacing earlier merges of them, and return the totals.

    Each table is derived from the one before it: the dates' partials, their months' and
    the totals. A merge that was stopped is mended by running it again. History is read
    as one row per channel and month, and only parts with a changed channel are rewritten.
    """
    spark, dates = silver_rows.sparkSession, sorted(set(dates))
    merged = tables.read_table(spark, lake.channel_contributions, CONTRIBUTIONS, missing_ok=True)
    days = silver_rows.where(F.col("ingestion_date").isin(dates))
    contributions = state.with_vanished(state.channel_contributions(days), merged.where(F.col("ingestion_date").isin(dates)))
    sinks.replace_partitions(contributions.select(*CONTRIBUTIONS.fieldNames()), lake.channel_contributions, dates)

    merged = tables.read_table(spark, lake.channel_contributions, CONTRIBUTIONS)
    part = sinks.part_of("channel_title", lake.state_parts)
    touched = _parts_in(merged.where(F.col("ingestion_date").isin(dates)).select(part.alias("part")))
    months = sorted({d.replace(day=1) for d in dates})
    in_months = [F.col("ingestion_date").between(m, (m + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1))
                 for m in months]
    renewed = (merged.where(reduce(or_, in_months))
               .withColumn("month", F.trunc("ingestion_date", "month")))
    sinks.replace_partitions(state.summed(renewed, "channel_title", "month"), lake.channel_months, months, partition_col="month")

    history = tables.read_table(spark, lake.channel_months, CHANNEL_MONTHS).where(part.isin(touched))
    sinks.replace_parts(state.channel_totals(history).withColumn("part", part), lake.channel_totals, touched)
    return tables.read_table(spark, lake.channel_totals, CHANNEL_TOTALS).drop("part")


def channel_performance_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time channel totals, maintained by merging silver dates in ascending order.

    A daily run merges one date; this first load of a whole feed merges a month's dates at a time.
    """
    lake = fresh_lake(spark, "channel_performance_merge")
    columns = ["ingestion_date", "channel_title", "video_id", "view_count", "like_count"]
    rows = silver(spark, data_dir, extra=()).select(*columns)
    dates = sinks.replace_partitions(rows, lake.silver_counts)
    stored = tables.read_table(spark, lake.silver_counts, rows.schema)
    totals = spark.createDataFrame([], CHANNEL_TOTALS).drop("part")
    for _, month in groupby(dates, key=lambda d: d.replace(day=1)):
        totals = merge_channel_dates(stored, lake, month)
    return totals


def upsert_video_state(silver_rows: DataFrame, lake: Lake) -> DataFrame:
    """Merge silver rows into the latest-state table, rewriting the parts that hold their videos."""
    spark, part = silver_rows.sparkSession, sinks.part_of("video_id", lake.state_parts)
    seen = cut_lineage(state.video_observations(silver_rows).withColumn("part", part))
    touched = _parts_in(seen)
    if touched:
        current = tables.read_table(spark, lake.video_state, VIDEO_STATE, missing_ok=True).where(F.col("part").isin(touched))
        sinks.replace_parts(state.merge_video_state(current, seen).withColumn("part", part), lake.video_state, touched)
    return tables.read_table(spark, lake.video_state, VIDEO_STATE, missing_ok=True).drop("part")


def video_latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current-state row per video, merged from the snapshots of the feed."""
    lake = fresh_lake(spark, "video_latest_state_upsert")
    return state.video_state_view(upsert_video_state(silver(spark, data_dir), lake))


def title_rows(silver_rows: DataFrame) -> DataFrame:
    """(ingestion_date, video_id, instant, video_title) rows that drive the title history."""
    return (silver_rows.where(F.col("video_id").isNotNull() & F.col("video_title").isNotNull())
            .withColumn("instant", snapshot_instant("ingestion_date", "snapshot_time"))
            .where(F.col("instant").isNotNull())
            .select("ingestion_date", "video_id", "instant", "video_title").distinct())


def video_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title versions of every video with their validity intervals: the feed's days merged into a new history."""
    return merge_title_days(silver(spark, data_dir), fresh_lake(spark, "video_title_history"))


def merge_title_days(silver_days: DataFrame, lake: Lake, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Merge silver rows of one or more dates into the title history, in any order of dates.

    The rows replace all earlier observations of ``dates``, which default to the dates
    present. Parts that gained or lost observations are rebuilt, others stay as they are.
    The history is written before the observations it follows from, so a merge that was
    stopped still finds what it has to replace when it runs again.
    """
    spark, part = silver_days.sparkSession, sinks.part_of("video_id", lake.state_parts)
    new = cut_lineage(title_rows(silver_days).withColumn("part", part).select(*TITLE_OBSERVATIONS.fieldNames()))
    if dates is None:
        dates = [r[0] for r in new.select("ingestion_date").distinct().collect()]
    stored = tables.read_table(spark, lake.title_observations, TITLE_OBSERVATIONS, missing_ok=True)
    replaced = F.col("ingestion_date").isin(list(dates))
    touched = _parts_in(new.unionByName(stored.where(replaced)))
    if touched:
        kept = stored.where(F.col("part").isin(touched) & ~replaced)
        observations = kept.unionByName(new)
        versions = versions_from_rows(observations.select("video_id", "instant", "video_title"))
        sinks.replace_parts(versions.withColumn("part", part), lake.title_history, touched)
        sinks.replace_parts(observations, lake.title_observations, touched)
    return tables.read_table(spark, lake.title_history, TITLE_HISTORY, missing_ok=True).drop("part")


_W = "WITH" + SILVER_SQL_CTES + ",\n"
_INSTANT = """CAST(ingestion_date AS TIMESTAMP) + to_seconds(CAST(substr(snapshot_time, 1, 2) AS INT) * 3600
    + CAST(substr(snapshot_time, 3, 2) AS INT) * 60 + CAST(substr(snapshot_time, 5, 2) AS INT))"""

CHANNEL_PERFORMANCE_MERGE_SQL = _W + """
x AS (SELECT 1)
SELECT channel_title, count(video_id) AS total_videos, CAST(sum(view_count) AS BIGINT) AS total_views,
  CAST(sum(like_count) AS BIGINT) AS total_likes FROM silver GROUP BY ALL"""

VIDEO_LATEST_STATE_UPSERT_SQL = _W + f"""
r AS (SELECT *, {_INSTANT} AS instant FROM silver WHERE video_id IS NOT NULL AND snapshot_time IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY instant DESC, view_count DESC NULLS LAST,
        region_code COLLATE "binary" ASC) AS rn,
        min(instant) OVER (PARTITION BY video_id) AS first_seen_at,
        max(instant) OVER (PARTITION BY video_id) AS last_seen_at,
        count(DISTINCT region_code) OVER (PARTITION BY video_id) AS regions_seen FROM r)
SELECT video_id, region_code, video_title, channel_title, view_count, like_count, comment_count,
  first_seen_at, last_seen_at, regions_seen FROM k WHERE rn = 1"""

VIDEO_TITLE_HISTORY_SQL = _W + f"""
r AS (SELECT DISTINCT video_id, {_INSTANT} AS instant, video_title FROM silver
      WHERE video_id IS NOT NULL AND video_title IS NOT NULL AND snapshot_time IS NOT NULL),
l AS (SELECT *, lag(video_title) OVER (PARTITION BY video_id ORDER BY instant, video_title COLLATE "binary") AS prev
      FROM r),
s AS (SELECT * FROM l WHERE prev IS NULL OR prev <> video_title)
SELECT video_id,
  CAST(row_number() OVER (PARTITION BY video_id ORDER BY instant, video_title COLLATE "binary") AS INTEGER) AS version,
  video_title, instant AS valid_from,
  lead(instant) OVER (PARTITION BY video_id ORDER BY instant, video_title COLLATE "binary") AS valid_to
FROM s"""
