"""Stored API pages to each fetch run's ordered item list.

A run's pages are read in page order, identical stored copies once. A page is good
when its status is 200 and its body is a complete JSON object. Items are taken from
good pages until the first page that is not good (excluded) or the first good page
without a next-page token (included). A page without ``items`` adds nothing. Nothing
after a gap in the page numbers counts, so a run whose page 1 isn't stored has no items.

Everything is a window over one run's few pages, partitioned by ``run_id``; items are
kept as their JSON text, every field in its order and non-ASCII characters as sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.functions.parsing import is_json_object, literal_supplementary, utc_date, utc_hhmmss

BODY_SCHEMA = "struct<items:array<string>,nextPageToken:string>"


def classify_pages(pages: DataFrame) -> DataFrame:
    """Each stored page once, with whether it is good, its token state and whether it is used.

    Adds ``good``, ``token`` (NULL when absent), ``items``, ``used`` and ``run_started``
    (the run's earliest fetch time).
    """
    distinct = pages.dropDuplicates(["run_id", "page_no"])
    body = F.from_json("body", BODY_SCHEMA)
    good = (F.col("status") == 200) & is_json_object("body")
    w = Window.partitionBy("run_id").orderBy("page_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    p = (distinct
         .withColumn("good", good)
         .withColumn("_parsed", F.when(F.col("good"), body))
         .withColumn("token", F.col("_parsed.nextPageToken"))
         .withColumn("items", F.coalesce(F.col("_parsed.items"), F.array().cast("array<string>")))
         # A good page with a non-empty token lets collection continue past it.
         .withColumn("_continues", F.col("good") & F.coalesce(F.col("token") != "", F.lit(False)))
         .withColumn("_prev_no", F.lag("page_no").over(w))
         .withColumn("_in_order", F.col("page_no") == F.coalesce("_prev_no", F.lit(0)) + 1)
         .withColumn("_blocked", F.coalesce(
             F.sum(F.when(~F.col("_continues") | ~F.col("_in_order"), 1).otherwise(0)).over(before), F.lit(0)))
         .withColumn("used", (F.col("_blocked") == 0) & F.col("_in_order") & F.col("good"))
         .withColumn("run_started", F.min("fetched_at").over(Window.partitionBy("run_id"))))
    return p.drop("_parsed", "_prev_no", "_continues")


def page_items(pages: DataFrame) -> DataFrame:
    """One row per kept item: run, page, 0-based position in the run, video id and item JSON."""
    used = classify_pages(pages).where(F.col("used"))
    w = Window.partitionBy("run_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = used.withColumn("_offset", F.coalesce(F.sum(F.size("items")).over(w), F.lit(0)))
    items = offsets.select("run_id", "region_code", "fetched_at", "run_started", "page_no", "_offset",
                           F.posexplode("items").alias("_pos", "_raw"))
    # The raw item text comes back with characters beyond the Basic Multilingual Plane
    # escaped; write them as themselves so the text keeps what the API sent.
    items = items.withColumn("item_json", literal_supplementary("_raw"))
    return items.select("run_id", "region_code", "fetched_at", "run_started", "page_no",
                        (F.col("_offset") + F.col("_pos")).cast("int").alias("item_no"),
                        F.get_json_object("item_json", "$.id").alias("video_id"), "item_json")


def run_items(pages: DataFrame) -> DataFrame:
    """Kept items of each run with the run's UTC date and HHmmss from its earliest fetch."""
    return (page_items(pages)
            .select("run_id", "region_code", utc_date("run_started").alias("ingestion_date"),
                    utc_hhmmss("run_started").alias("snapshot_time"), "item_no", "video_id", "item_json"))


def landed_items(pages: DataFrame) -> DataFrame:
    """Each run's kept items as typed bronze rows under the run's snapshot path.

    The path takes the UTC date and time of the run's earliest fetch. ``run_id`` and
    ``item_no`` come before the bronze columns. Fields that the item lacks are NULL.
    """
    source_file = F.concat("region_code", F.lit("/"), utc_date("run_started").cast("string"),
                           F.lit("/trending_videos_"), utc_hhmmss("run_started"), F.lit(".json"))
    return (page_items(pages)
            .select("run_id", "item_no", source_file.alias("source_file"), F.col("run_started").alias("landed_at"),
                    F.from_json("item_json", schemas.ITEM).alias("_item"))
            .select("run_id", "item_no", "source_file", "landed_at", "_item.*"))


def one_run_per_path(landed: DataFrame) -> DataFrame:
    """Landed items without the runs that a run of the same path and a greater id overwrites."""
    last = F.max("run_id").over(Window.partitionBy("source_file"))
    return landed.withColumn("_last", last).where(F.col("run_id") == F.col("_last")).drop("_last")


def truncated_runs_report(pages: DataFrame) -> DataFrame:
    """Per run: pages stored and used, items kept, and why collection stopped."""
    p = classify_pages(pages)
    w_all = Window.partitionBy("run_id").orderBy("page_no")
    # The page where collection stopped: the first page that is not used, or the last used page.
    p = p.withColumn("_next_no", F.lead("page_no").over(w_all))
    per = p.groupBy("run_id").agg(
        F.first("region_code", ignorenulls=True).alias("region_code"),
        F.count(F.lit(1)).alias("pages_stored"),
        F.count(F.when(F.col("used"), 1)).alias("pages_used"),
        F.sum(F.when(F.col("used"), F.size("items")).otherwise(0)).cast("long").alias("items_kept"),
        F.min(F.when(~F.col("used"), F.struct("page_no", "status", "good", "_in_order"))).alias("_stop"),
        F.max(F.when(F.col("used"), F.struct("page_no", "token", "_next_no"))).alias("_last"),
    )
    last_token = F.col("_last.token")
    reason = (F.when(F.col("_stop").isNotNull() & F.col("_stop._in_order") & (F.col("_stop.status") != 200)
                     & F.col("_last").isNotNull() & (last_token != ""),
                     "failed_status")
              .when(F.col("_stop").isNotNull() & F.col("_stop._in_order") & (F.col("_stop.status") == 200)
                    & ~F.col("_stop.good") & F.col("_last").isNotNull() & (last_token != ""),
                    "bad_body")
              .when(F.col("_last").isNull() & ~F.col("_stop._in_order"), "missing_page")
              .when(F.col("_last").isNull() & F.col("_stop.status").isNotNull() & (F.col("_stop.status") != 200),
                    "failed_status")
              .when(F.col("_last").isNull(), "bad_body")
              .when(last_token.isNull(), "complete")
              .when(last_token == "", "empty_token")
              .otherwise("missing_page"))
    return per.select("run_id", "region_code", "pages_stored", "pages_used", "items_kept",
                      reason.alias("stop_reason"))
