"""Trend analytics over silver: per-snapshot changes, day-over-day movement, streaks,
overlaps, ranks and mixes.

Every window here runs over data that is first aggregated to one row per video and
snapshot, or per region and day, so no window partition holds the raw rows of a hot
region or channel. Windows partitioned by a single low-cardinality key (a region) only
ever see its distinct dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.parsing import (duration_seconds, hours_between, normalize_tag, path_date, path_region,
                                          snapshot_instant)
from trendlake.session import cut_lineage


def _with_instant(silver: DataFrame) -> DataFrame:
    return silver.withColumn("instant", snapshot_instant("ingestion_date", "snapshot_time"))


def _few(column: str) -> F.Column:
    """Distinct non-NULL values of a column that has few (regions, dates, times of day), without copying rows."""
    return F.size(F.collect_set(column)).cast("long")


def dedup_latest_snapshot(silver: DataFrame) -> DataFrame:
    """Each video once per region and day, from the day's last snapshot file.

    Ties inside that file go to the greatest views, likes, comments, then the text
    columns ascending, NULLs last throughout; ``snapshots`` counts all of the video's
    rows that day. One partially aggregated group-by does both, so a video's copies never
    meet in one task and rows are shuffled once.
    """
    keys = ["region_code", "ingestion_date", "video_id"]
    texts = ["video_title", "channel_title", "category_name"]
    kept = ["snapshot_time", *texts, "view_count", "like_count", "comment_count"]
    # The least struct wins: ~x falls as x grows, without overflow, and a NULL sorts behind its flag.
    greatest = [F.col("snapshot_time").cast("long"), *[F.col(c) for c in ("view_count", "like_count", "comment_count")]]
    order = [part for value in [*[F.bitwise_not(g) for g in greatest], *[F.col(c) for c in texts]]
             for part in (value.isNull(), value)]
    best = F.min_by(F.struct(*kept), F.struct(*[part.alias(f"_{i}") for i, part in enumerate(order)]))
    return (silver.where(F.col("video_id").isNotNull()).groupBy(*keys)
            .agg(best.alias("_best"), F.count(F.lit(1)).alias("snapshots"))
            .select(*keys, *[F.col("_best")[c].alias(c) for c in kept], "snapshots"))


def video_daily_growth(latest: DataFrame) -> DataFrame:
    """Day-over-day view growth per region and video, from deduplicated daily rows."""
    w = Window.partitionBy("region_code", "video_id").orderBy("ingestion_date")
    return (latest.select("region_code", "ingestion_date", "video_id", "view_count")
            .withColumn("prev_date", F.lag("ingestion_date").over(w))
            .withColumn("prev_views", F.lag("view_count").over(w))
            .withColumn("views_gain", F.col("view_count") - F.col("prev_views")))


def trending_streaks(silver: DataFrame) -> DataFrame:
    """Maximal runs of calendar-consecutive days a video trended in a region."""
    days = (silver.where(F.col("video_id").isNotNull())
            .select("region_code", "video_id", "ingestion_date").distinct())
    w = Window.partitionBy("region_code", "video_id").orderBy("ingestion_date")
    islands = days.withColumn("_grp", F.date_sub("ingestion_date", F.row_number().over(w)))
    return (islands.groupBy("region_code", "video_id", "_grp")
            .agg(F.min("ingestion_date").alias("streak_start"), F.max("ingestion_date").alias("streak_end"))
            .select("region_code", "video_id", "streak_start", "streak_end",
                    (F.datediff("streak_end", "streak_start") + 1).cast("int").alias("days")))


def new_entries_per_day(silver: DataFrame) -> DataFrame:
    """Distinct videos per region and day, and how many trended there for the first time."""
    days = (silver.where(F.col("video_id").isNotNull())
            .select("region_code", "video_id", "ingestion_date").distinct())
    first = days.withColumn("_first", F.min("ingestion_date").over(Window.partitionBy("region_code", "video_id")))
    return (first.groupBy("region_code", "ingestion_date")
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.count(F.when(F.col("_first") == F.col("ingestion_date"), 1)).alias("new_videos")))


def region_dates(presence: DataFrame) -> DataFrame:
    """Each region's distinct dates with the previous and next date that has rows."""
    w = Window.partitionBy("region_code").orderBy("ingestion_date")
    return (presence.select("region_code", "ingestion_date").distinct()
            .withColumn("previous_date", F.lag("ingestion_date").over(w))
            .withColumn("next_date", F.lead("ingestion_date").over(w)))


def dropped_out_videos(silver: DataFrame) -> DataFrame:
    """Videos present on a region's previous date with rows and absent on this one."""
    # Read three times below: materialised once so silver is not recomputed per branch.
    presence = cut_lineage(silver.where(F.col("video_id").isNotNull())
                           .select("region_code", "ingestion_date", "video_id").distinct())
    dates = region_dates(presence).select("region_code", "ingestion_date", "next_date")
    # The region date list is small; adaptive execution broadcasts it from its measured size.
    moved = (presence.join(dates, ["region_code", "ingestion_date"])
             .where(F.col("next_date").isNotNull())
             .select("region_code", F.col("next_date").alias("ingestion_date"), "video_id",
                     F.col("ingestion_date").alias("previous_date")))
    return moved.join(presence, ["region_code", "ingestion_date", "video_id"], "left_anti")


def time_to_trend(silver: DataFrame) -> DataFrame:
    """Hours from publication to a video's first trending snapshot in any region.

    Snapshots without a readable run time don't count as a first one; a video seen only in
    such has no first snapshot.
    """
    rows = _with_instant(silver.where(F.col("video_id").isNotNull()))
    first = (rows.groupBy("video_id")
             .agg(F.min(F.when(F.col("instant").isNotNull(), F.struct("instant", "region_code"))).alias("_first"),
                  F.min("publish_timestamp").alias("published_at")))
    return first.select("video_id", F.col("_first.instant").alias("first_seen_at"),
                        F.col("_first.region_code").alias("first_region"), "published_at",
                        hours_between("_first.instant", "published_at").alias("hours_to_trend"))


def category_share_daily(daily: DataFrame) -> DataFrame:
    """Each category's share of its region's views per day; NULL views read as 0."""
    views = F.coalesce(F.col("total_views"), F.lit(0)).cast("long")
    total = F.sum("views").over(Window.partitionBy("region_code", "ingestion_date"))
    return (daily.select("region_code", "ingestion_date", "category_name", views.alias("views"))
            .withColumn("share", F.when(total != 0, F.col("views") / total)))


def rolling_category_views_7d(daily: DataFrame) -> DataFrame:
    """Seven-day rolling views per region and named category; missing days are not filled."""
    w = (Window.partitionBy("region_code", "category_name").orderBy(F.unix_date("ingestion_date"))
         .rangeBetween(-6, 0))
    return (daily.where(F.col("category_name").isNotNull())
            .select("region_code", "category_name", "ingestion_date",
                    F.sum(F.coalesce("total_views", F.lit(0))).over(w).cast("long").alias("views_7d"),
                    F.count(F.lit(1)).over(w).cast("int").alias("days_present")))


def channel_daily_rank(silver: DataFrame) -> DataFrame:
    """Channels of each region and day ranked by views; ties share a rank, NULL views last."""
    per = (silver.where(F.col("channel_title").isNotNull())
           .groupBy("region_code", "ingestion_date", "channel_title")
           .agg(F.sum("view_count").alias("views"), F.count(F.lit(1)).alias("entries")))
    w = Window.partitionBy("region_code", "ingestion_date").orderBy(F.col("views").desc_nulls_last())
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def tag_counts_daily(silver: DataFrame) -> DataFrame:
    """Entries and distinct videos per normalised tag, region and day; a row counts once per tag."""
    tags = F.array_distinct(F.filter(F.transform("tags", normalize_tag), lambda t: t.isNotNull()))
    return (silver.where(F.col("tags").isNotNull())
            .select("region_code", "ingestion_date", "video_id", F.explode(tags).alias("tag"))
            .groupBy("region_code", "ingestion_date", "tag")
            .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("video_id").alias("videos")))


def weekly_tag_videos(items: DataFrame) -> DataFrame:
    """Each region's distinct (week, video, normalised tag) rows; a video without tags has one with a NULL tag.

    Weeks begin on the Monday on or before the bronze item's folder date. Items without an id or a dated folder are left out.
    """
    tags = F.array_distinct(F.filter(F.transform("snippet.tags", normalize_tag), lambda t: t.isNotNull()))
    return (items.where(F.col("id").isNotNull() & path_date("source_file").isNotNull())
            .select(path_region("source_file").alias("region_code"), F.trunc(path_date("source_file"), "week").alias("week_start"),
                    F.col("id").alias("video_id"), F.explode_outer(tags).alias("tag")).distinct())


def rising_tags(weekly: DataFrame, n: int = 10) -> DataFrame:
    """Per region and week, the n tags whose share of the trending videos grew most against the week before.

    ``weekly`` comes from ``weekly_tag_videos`` and is read several times. Weeks whose week before had no
    trending video are left out. Within a region and week all gains have the same denominator, so they are
    ranked by their numerators, whole numbers; ties go to the tag of more videos, then by tag.
    """
    week = ["region_code", "week_start"]
    later = F.date_add("week_start", 7).alias("week_start")
    totals = weekly.groupBy(*week).agg(F.countDistinct("video_id").alias("total"))
    tagged = weekly.where(F.col("tag").isNotNull()).groupBy(*week, "tag").agg(F.count("*").alias("videos"))
    both = totals.join(totals.select("region_code", later, F.col("total").alias("previous_total")), week)
    before = tagged.select("region_code", later, "tag", F.col("videos").alias("previous_videos"))
    grown = (tagged.join(before, [*week, "tag"], "left").join(both, week)
             .withColumn("previous_videos", F.coalesce("previous_videos", F.lit(0)))
             .withColumn("_more", F.expr("videos * previous_total - previous_videos * total")).where(F.col("_more") > 0))
    order = Window.partitionBy(*week).orderBy(F.desc("_more"), F.desc("videos"), "tag")
    return (grown.withColumn("position", F.row_number().over(order).cast("int")).where(F.col("position") <= n)
            .select(*week, "position", "tag", "videos", "previous_videos",
                    (F.col("_more") / (F.col("total") * F.col("previous_total"))).alias("gain")))


def top_videos_per_category_day(silver: DataFrame, n: int = 3) -> DataFrame:
    """The n most-viewed distinct videos per region, day and category name."""
    per = (silver.where(F.col("video_id").isNotNull() & F.col("view_count").isNotNull())
           .groupBy("region_code", "ingestion_date", "category_name", "video_id")
           .agg(F.max("view_count").alias("max_views")))
    w = Window.partitionBy("region_code", "ingestion_date", "category_name").orderBy(
        F.col("max_views").desc(), F.col("video_id").asc())
    return (per.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= n)
            .select("region_code", "ingestion_date", "category_name", "position", "video_id", "max_views"))


def region_overlap_daily(silver: DataFrame) -> DataFrame:
    """Jaccard index of two regions' distinct videos per day, for pairs sharing a video.

    Videos are first grouped by the exact set of regions they reached that day, so
    region pairs are expanded once per distinct set instead of once per video.
    """
    # Read twice below: materialised once so silver is not recomputed per branch.
    presence = cut_lineage(silver.where(F.col("video_id").isNotNull())
                           .select("ingestion_date", "video_id", "region_code").distinct())
    sizes = presence.groupBy("ingestion_date", "region_code").agg(F.count(F.lit(1)).alias("n"))
    sets = (presence.groupBy("ingestion_date", "video_id")
            .agg(F.array_sort(F.collect_list("region_code")).alias("regions"))
            .where(F.size("regions") >= 2)
            .groupBy("ingestion_date", "regions").agg(F.count(F.lit(1)).alias("videos")))
    pairs = (sets.select("ingestion_date", "videos", F.posexplode("regions").alias("i", "region_a"), "regions")
             .select("ingestion_date", "videos", "i", "region_a", F.posexplode("regions").alias("j", "region_b"))
             .where(F.col("i") < F.col("j"))
             .groupBy("ingestion_date", "region_a", "region_b").agg(F.sum("videos").alias("shared")))
    a = sizes.select("ingestion_date", F.col("region_code").alias("region_a"), F.col("n").alias("n_a"))
    b = sizes.select("ingestion_date", F.col("region_code").alias("region_b"), F.col("n").alias("n_b"))
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    return (pairs.join(a, ["ingestion_date", "region_a"]).join(b, ["ingestion_date", "region_b"])
            .select("ingestion_date", "region_a", "region_b", F.col("shared").cast("long").alias("shared"),
                    union.cast("long").alias("union_size"), (F.col("shared") / union).alias("jaccard")))


def engagement_rates(silver: DataFrame) -> DataFrame:
    """Likes and comments per view for each region, day and category name."""
    views_ok = F.col("view_count").isNotNull() & (F.col("view_count") > 0)
    like_ok = views_ok & F.col("like_count").isNotNull()
    comment_ok = views_ok & F.col("comment_count").isNotNull()
    return (silver.groupBy("region_code", "ingestion_date", "category_name")
            .agg((F.sum(F.when(like_ok, F.col("like_count")).cast("double"))
                  / F.sum(F.when(like_ok, F.col("view_count")).cast("double"))).alias("like_rate"),
                 (F.sum(F.when(comment_ok, F.col("comment_count")).cast("double"))
                  / F.sum(F.when(comment_ok, F.col("view_count")).cast("double"))).alias("comment_rate"),
                 F.count(F.when(like_ok, 1)).alias("rated_rows")))


def snapshot_intraday_changes(silver: DataFrame) -> DataFrame:
    """Views gained between a video's first and last snapshot of a day, when it has two or more."""
    per = (silver.where(F.col("video_id").isNotNull() & F.col("view_count").isNotNull()
                        & F.col("snapshot_time").isNotNull())
           .groupBy("region_code", "ingestion_date", "video_id", "snapshot_time")
           .agg(F.max("view_count").alias("views")))
    day = (per.groupBy("region_code", "ingestion_date", "video_id")
           .agg(F.count(F.lit(1)).alias("_times"),
                F.min("snapshot_time").alias("first_time"), F.max("snapshot_time").alias("last_time"),
                F.min_by("views", "snapshot_time").alias("first_views"),
                F.max_by("views", "snapshot_time").alias("last_views")))
    return (day.where(F.col("_times") >= 2).drop("_times")
            .withColumn("gain", F.col("last_views") - F.col("first_views")))


def channel_category_mix(silver: DataFrame) -> DataFrame:
    """How each channel title's entries split across category names."""
    per = (silver.where(F.col("channel_title").isNotNull())
           .groupBy("channel_title", "category_name").agg(F.count(F.lit(1)).alias("entries")))
    return per.withColumn("share", F.col("entries") / F.sum("entries").over(Window.partitionBy("channel_title")))


# Length buckets by total seconds: (name, exclusive upper bound).
DURATION_BUCKETS = [("under_1m", 60), ("1_4m", 240), ("4_20m", 1200), ("20_60m", 3600)]


def duration_bucket(c) -> F.Column:
    secs = duration_seconds(c)
    expr = F.when(secs.isNull(), "unknown").when(secs == 0, "zero")
    for name, bound in DURATION_BUCKETS:
        expr = expr.when(secs < bound, name)
    return expr.otherwise("over_1h")


def duration_buckets(silver_with_duration: DataFrame) -> DataFrame:
    """Distinct videos and entries per category name and video length bucket."""
    return (silver_with_duration.withColumn("bucket", duration_bucket("duration"))
            .groupBy("category_name", "bucket")
            .agg(F.countDistinct("video_id").alias("videos"), F.count(F.lit(1)).alias("entries")))


def region_daily_summary(silver: DataFrame) -> DataFrame:
    """Size of each region's trending feed per day."""
    return (silver.groupBy("region_code", "ingestion_date")
            .agg(_few("snapshot_time").alias("snapshots"),
                 F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("video_id").alias("distinct_videos"),
                 F.countDistinct("channel_title").alias("distinct_channels"),
                 F.sum("view_count").alias("total_views"),
                 F.count(F.when(F.col("category_name").isNull(), 1)).alias("null_categories")))


def cross_region_videos(silver: DataFrame) -> DataFrame:
    """Videos trending in two or more regions on the same day."""
    per = (silver.where(F.col("video_id").isNotNull())
           .groupBy("ingestion_date", "video_id", "region_code").agg(F.count(F.lit(1)).alias("_n")))
    return (per.groupBy("ingestion_date", "video_id")
            .agg(F.count(F.lit(1)).alias("regions"),
                 F.array_sort(F.collect_list("region_code")).alias("region_list"),
                 F.sum("_n").alias("entries"))
            .where(F.col("regions") >= 2))


def count_regressions(silver: DataFrame) -> DataFrame:
    """Consecutive snapshots of a video in a region where its views went down."""
    per = (_with_instant(silver.where(F.col("video_id").isNotNull()))
           .where(F.col("instant").isNotNull())
           .groupBy("region_code", "video_id", "instant").agg(F.max("view_count").alias("views"))
           .where(F.col("views").isNotNull()))
    w = Window.partitionBy("region_code", "video_id").orderBy("instant")
    return (per.withColumn("prev_at", F.lag("instant").over(w))
            .withColumn("prev_views", F.lag("views").over(w))
            .where(F.col("views") < F.col("prev_views"))
            .select("region_code", "video_id", "prev_at", F.col("instant").alias("at"), "prev_views", "views"))


def title_versions(silver: DataFrame) -> DataFrame:
    """Slowly changing history of each video's title: one row per version and its validity.

    Rows are ordered by snapshot instant, then title; a version starts wherever the title
    differs from the previous row's, so a title that returns opens a new version.
    """
    rows = (_with_instant(silver.where(F.col("video_id").isNotNull() & F.col("video_title").isNotNull()))
            .where(F.col("instant").isNotNull())
            .select("video_id", "instant", "video_title").distinct())
    return versions_from_rows(rows)


def versions_from_rows(rows: DataFrame) -> DataFrame:
    """Title versions from distinct (video_id, instant, video_title) rows."""
    w = Window.partitionBy("video_id").orderBy("instant", "video_title")
    starts = (rows.withColumn("_prev", F.lag("video_title").over(w))
              .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("video_title"))))
    wv = Window.partitionBy("video_id").orderBy("instant", "video_title")
    return (starts.withColumn("version", F.row_number().over(wv).cast("int"))
            .withColumn("valid_to", F.lead("instant").over(wv))
            .select("video_id", "version", "video_title", F.col("instant").alias("valid_from"), "valid_to"))


def channel_reach(silver: DataFrame) -> DataFrame:
    """How widely each exact channel title trends: regions, days, videos, entries and span."""
    return (silver.where(F.col("channel_title").isNotNull())
            .groupBy("channel_title")
            .agg(_few("region_code").alias("regions"),
                 _few("ingestion_date").alias("days"),
                 F.countDistinct("video_id").alias("videos"),
                 F.count(F.lit(1)).alias("entries"),
                 F.min("ingestion_date").alias("first_date"),
                 F.max("ingestion_date").alias("last_date")))


def publish_hour_profile(silver: DataFrame) -> DataFrame:
    """Distinct trending videos per region by the UTC hour of their earliest publication time."""
    first = (silver.where(F.col("video_id").isNotNull() & F.col("publish_timestamp").isNotNull())
             .groupBy("region_code", "video_id").agg(F.min("publish_timestamp").alias("_published")))
    hour = F.floor(F.pmod(F.unix_seconds("_published"), F.lit(86400)) / 3600).cast("int")
    return (first.groupBy("region_code", hour.alias("publish_hour"))
            .agg(F.count(F.lit(1)).alias("videos")))
