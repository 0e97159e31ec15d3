"""Incrementally maintained tables: channel totals by merged dates, each video's latest
state, and the title history of each video.

Each merge is order-independent and idempotent, so dates can be processed in any order
or twice with the same final table:

* channel totals rest on one partial aggregate per (date, channel) and one per (month,
  channel). Merging a date replaces its partials, then its month's, then the totals of
  the channels in the parts it touched.
* a video's state keeps its latest snapshot row (greatest instant, then views, then
  region), the least and greatest instant and the set of regions, all of which merge
  by max, min and union.
* the title history keeps its distinct observations; merging a date replaces that
  date's observations and rebuilds the versions in the parts it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.parsing import snapshot_instant


PARTIALS = ["entries", "videos", "views", "view_values", "likes", "like_values"]


def channel_contributions(silver_days: DataFrame) -> DataFrame:
    """Per date and exact channel title: rows, appearances, and view and like sums with their counts."""
    return (silver_days.groupBy("ingestion_date", "channel_title")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count("video_id").alias("videos"),
                 F.sum(F.coalesce("view_count", F.lit(0))).alias("views"),
                 F.count("view_count").alias("view_values"),
                 F.sum(F.coalesce("like_count", F.lit(0))).alias("likes"),
                 F.count("like_count").alias("like_values")))


def summed(partials: DataFrame, *keys: str) -> DataFrame:
    """Partials added up by ``keys``."""
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in PARTIALS])


def with_vanished(contributions: DataFrame, before: DataFrame) -> DataFrame:
    """Contributions of some dates, with zeros for channels that only ``before``, their earlier merge, had.

    The zeros tell later steps, also those of a rerun after a stop, which totals to renew.
    """
    zeros = before.select("ingestion_date", "channel_title", *[F.lit(0).cast("long").alias(c) for c in PARTIALS])
    return summed(contributions.unionByName(zeros), "ingestion_date", "channel_title")


def channel_totals(partials: DataFrame) -> DataFrame:
    """All-time channel totals from partials; a sum with no values is NULL, a channel without rows is left out."""
    return summed(partials, "channel_title").where("entries > 0").select(
        "channel_title", F.col("videos").alias("total_videos"),
        F.when(F.col("view_values") > 0, F.col("views")).alias("total_views"),
        F.when(F.col("like_values") > 0, F.col("likes")).alias("total_likes"))


STATE_COLUMNS = ["video_id", "region_code", "video_title", "channel_title", "view_count", "like_count",
                 "comment_count", "first_seen_at", "last_seen_at", "regions"]


def _latest_order():
    # The last four settle ties, so the order of merging never shows.
    return [F.col("last_seen_at").desc(), F.col("view_count").desc_nulls_last(), F.col("region_code").asc(),
            *[F.col(c).desc_nulls_last() for c in ("like_count", "comment_count", "video_title", "channel_title")]]


def video_observations(silver_days: DataFrame) -> DataFrame:
    """Silver rows as per-video state candidates, in the state's columns."""
    rows = (silver_days.where(F.col("video_id").isNotNull())
            .withColumn("instant", snapshot_instant("ingestion_date", "snapshot_time"))
            .where(F.col("instant").isNotNull()))
    return rows.select("video_id", "region_code", "video_title", "channel_title", "view_count", "like_count",
                       "comment_count", F.col("instant").alias("first_seen_at"),
                       F.col("instant").alias("last_seen_at"), F.array("region_code").alias("regions"))


def merge_video_state(state: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge candidates into the state: the newest snapshot wins, older ones never overwrite.

    The first instant and the regions are a partially aggregated group-by; the latest
    row is picked by one window over the video's distinct candidates.
    """
    # Identical candidates collapse first (a partial aggregate), so a video's window
    # partition holds its distinct snapshot rows, never its copies.
    both = state.select(*STATE_COLUMNS).unionByName(observations.select(*STATE_COLUMNS)).distinct()
    spans = (both.groupBy("video_id")
             .agg(F.min("first_seen_at").alias("first_seen_at"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("regions")))).alias("regions")))
    w = Window.partitionBy("video_id").orderBy(*_latest_order())
    latest = (both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
              .select("video_id", "region_code", "video_title", "channel_title", "view_count", "like_count",
                      "comment_count", "last_seen_at"))
    return latest.join(spans, "video_id").select(*STATE_COLUMNS)


def video_state_view(state: DataFrame) -> DataFrame:
    """The published latest-state columns, with the number of regions seen."""
    return state.select("video_id", "region_code", "video_title", "channel_title", "view_count", "like_count",
                        "comment_count", "first_seen_at", "last_seen_at",
                        F.size("regions").cast("long").alias("regions_seen"))
