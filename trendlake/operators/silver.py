"""Bronze items to silver rows: flatten, parse, enrich with category names, stamp.

Silver keeps one row per bronze item of a dated snapshot folder, with nothing
deduplicated: a video seen by two runs of a day is two rows, and a category id listed
twice in a region's document yields two rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.parsing import (
    parse_count,
    parse_instant,
    path_date,
    path_region,
    path_snapshot_time,
)
from trendlake.schemas import SILVER_COLUMNS


def flatten_videos(items: DataFrame) -> DataFrame:
    """Every bronze item as typed flat columns; no row is dropped.

    Counts are parsed as signed base-10 integers that fit 64 bits and times as
    ISO-8601 instants; anything else becomes NULL while the row stays.
    """
    s, st = F.col("snippet"), F.col("statistics")
    return items.select(
        "source_file",
        F.col("id").alias("video_id"),
        s.getField("title").alias("video_title"),
        s.getField("channelId").alias("channel_id"),
        s.getField("channelTitle").alias("channel_title"),
        s.getField("categoryId").alias("category_id"),
        s.getField("tags").alias("tags"),
        parse_instant(s.getField("publishedAt")).alias("publish_timestamp"),
        parse_count(st.getField("viewCount")).alias("view_count"),
        parse_count(st.getField("likeCount")).alias("like_count"),
        parse_count(st.getField("commentCount")).alias("comment_count"),
        F.col("contentDetails").getField("duration").alias("duration"),
    )


def flatten_categories(docs: DataFrame) -> DataFrame:
    """Category documents unnested to (region_code, category_id, category_name, assignable).

    A NULL or empty ``items`` array gives no rows; duplicate ids give one row each.
    """
    return (docs.select("region_code", F.explode("items").alias("c"))
            .select("region_code",
                    F.col("c.id").alias("category_id"),
                    F.col("c.snippet.title").alias("category_name"),
                    F.col("c.snippet.assignable").alias("assignable")))


def with_category(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join on region and exact category id; unmatched or NULL ids get a NULL name."""
    dim = categories.select("region_code", "category_id", "category_name")
    return videos.join(dim, ["region_code", "category_id"], "left")


def silver_rows(items: DataFrame, docs: DataFrame, processed_at: dt.datetime | None = None,
                extra: tuple[str, ...] = ("snapshot_time",)) -> DataFrame:
    """Silver rows for every dated bronze item, in the published column order.

    ``processed_at`` is the run's clock, one value per run; ``extra`` names additional
    flat columns to keep (``snapshot_time``, ``source_file``, ``channel_id``, ``duration``).
    """
    clock = F.lit(processed_at) if processed_at is not None else F.current_timestamp()
    s, st = F.col("snippet"), F.col("statistics")
    # One projection straight over the scan, then the date filter: Spark then prunes the
    # nested structs to the fields a query uses.
    flat = items.select(
        path_region("source_file").alias("region_code"),
        path_date("source_file").alias("ingestion_date"),
        path_snapshot_time("source_file").alias("snapshot_time"),
        "source_file",
        F.col("id").alias("video_id"),
        s.getField("title").alias("video_title"),
        parse_instant(s.getField("publishedAt")).alias("publish_timestamp"),
        s.getField("channelTitle").alias("channel_title"),
        s.getField("channelId").alias("channel_id"),
        s.getField("categoryId").alias("category_id"),
        s.getField("tags").alias("tags"),
        parse_count(st.getField("viewCount")).alias("view_count"),
        parse_count(st.getField("likeCount")).alias("like_count"),
        parse_count(st.getField("commentCount")).alias("comment_count"),
        F.col("contentDetails").getField("duration").alias("duration"),
        s.getField("description").alias("description"),
    ).where(F.col("ingestion_date").isNotNull())
    enriched = with_category(flat, flatten_categories(docs))
    cols = [c for c in SILVER_COLUMNS if c != "processed_timestamp"]
    return enriched.select(*cols, clock.cast("timestamp").alias("processed_timestamp"), *extra)


def published(silver: DataFrame) -> DataFrame:
    """Silver in exactly the published columns."""
    return silver.select(*SILVER_COLUMNS)
