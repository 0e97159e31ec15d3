"""Dashboard report queries over the gold tables.

A selection is a region, a date range whose end is also the snapshot date, and a list
of category names: ``None`` means every named category of the region (so uncategorised
rows drop out), an empty list means no filter. Report values coalesce all-NULL sums to
0; the gold tables keep them NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.formatting import date_label, thousands, watch_url

DEFAULT_RANGE_DAYS = 7
LEADERBOARD_SIZE = 10
# Most columns a pivot may produce, as Spark's own pivot bound.
MAX_PIVOT_VALUES = 10_000


def date_bounds(daily: DataFrame) -> DataFrame:
    """Per region: first and last date, and the default range start (last date minus 7 days)."""
    return (daily.groupBy("region_code")
            .agg(F.min("ingestion_date").alias("min_date"), F.max("ingestion_date").alias("max_date"))
            .withColumn("default_start", F.date_sub("max_date", DEFAULT_RANGE_DAYS)))


def category_options(daily: DataFrame) -> DataFrame:
    """Per region, the distinct non-NULL category names in code-point order, with positions."""
    names = daily.where(F.col("category_name").isNotNull()).select("region_code", "category_name").distinct()
    w = Window.partitionBy("region_code").orderBy("category_name")
    return names.withColumn("position", F.row_number().over(w).cast("int"))


def in_range(daily: DataFrame, start, end) -> DataFrame:
    return daily.where(F.col("ingestion_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def in_categories(daily: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Default (None): named categories only; empty list: no filter; else exact names."""
    if categories is None:
        return daily.where(F.col("category_name").isNotNull())
    if len(categories) == 0:
        return daily
    return daily.where(F.col("category_name").isin(list(categories)))


def snapshot_kpis(snapshot: DataFrame) -> DataFrame:
    """Views, likes and entries of a filtered snapshot; 0 for all-NULL sums; no row when empty."""
    return (snapshot.agg(F.count(F.lit(1)).alias("_rows"),
                         F.max("ingestion_date").alias("snapshot_date"),
                         F.coalesce(F.sum("total_views"), F.lit(0)).cast("long").alias("views"),
                         F.coalesce(F.sum("total_likes"), F.lit(0)).cast("long").alias("likes"),
                         F.coalesce(F.sum("video_count"), F.lit(0)).cast("long").alias("videos"))
            .where(F.col("_rows") > 0).drop("_rows"))


def views_by_category(snapshot: DataFrame) -> DataFrame:
    """Bar-chart rows of a filtered snapshot, not re-aggregated and not zero-filled."""
    return snapshot.select("category_name", "total_views")


def newest_date_of(daily: DataFrame, region: str):
    """Scalar subquery: the region's newest date."""
    return daily.where(F.col("region_code") == region).agg(F.max("ingestion_date")).scalar()


def region_snapshot(daily: DataFrame, region: str, date=None, categories: list[str] | None = None) -> DataFrame:
    """The region's daily rows on ``date`` (default its newest date) passing the category selection."""
    rows = daily.where(F.col("region_code") == region)
    day = newest_date_of(daily, region) if date is None else F.lit(date).cast("date")
    return in_categories(rows.where(F.col("ingestion_date") == day), categories)


def top_video_card(most_liked: DataFrame, prefix: str | None = None) -> DataFrame:
    """Display card of each region and day's most-liked video."""
    url = watch_url("video_id") if prefix is None else watch_url("video_id", prefix)
    return most_liked.select("region_code", "ingestion_date", date_label("ingestion_date").alias("date_label"),
                             "video_title", "channel_title", thousands("like_count").alias("likes_text"),
                             url.alias("watch_url"))


def views_series(daily: DataFrame, region: str, start, end, categories: list[str] | None = None) -> DataFrame:
    """Daily rows of a region within [start, end] that pass the selection, NULL names dropped."""
    rows = in_range(daily.where(F.col("region_code") == region), start, end)
    return in_categories(rows, categories).where(F.col("category_name").isNotNull())


def views_pivot(series: DataFrame, values: list[str] | None = None) -> DataFrame:
    """Date x category matrix of summed views; missing cells are 0, missing dates not added.

    Pass ``values`` (the sorted category names) to skip the job that finds them.
    """
    if values is None:
        values = [r[0] for r in series.select("category_name").distinct()
                  .orderBy("category_name").limit(MAX_PIVOT_VALUES + 1).collect()]
        if len(values) > MAX_PIVOT_VALUES:
            raise ValueError(f"more than {MAX_PIVOT_VALUES} categories to pivot")
    wide = series.groupBy("ingestion_date").pivot("category_name", values).agg(F.sum("total_views"))
    # Columns go by position: two names may differ only in case.
    wide = wide.toDF("ingestion_date", *[f"_{i}" for i in range(len(values))]).orderBy("ingestion_date")
    return wide.select("ingestion_date", *[F.coalesce(f"_{i}", F.lit(0)).cast("long").alias(v)
                                           for i, v in enumerate(values)])


def views_matrix(series: DataFrame) -> DataFrame:
    """The views pivot as one row per date: a map from every category name of the series to its views.

    Missing cells are 0. Unlike columns, the keys need no job to find them first, and
    any number of names fits.
    """
    names = series.agg(F.array_sort(F.collect_set("category_name"))).scalar()
    sums = series.groupBy("ingestion_date", "category_name").agg(F.sum("total_views").alias("views"))
    days = sums.groupBy("ingestion_date").agg(
        F.map_from_entries(F.collect_list(F.struct("category_name", "views"))).alias("_views"))
    cell = lambda name: F.coalesce(F.try_element_at("_views", name), F.lit(0)).cast("long")
    return (days.withColumn("_names", names)
            .select("ingestion_date", F.map_from_arrays("_names", F.transform("_names", cell)).alias("views")))


def channel_leaderboard(channels: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """The n channels with the most all-time views, ranked 1..n."""
    order = [F.col("total_views").desc_nulls_last(), F.col("channel_title").asc_nulls_last()]
    top = channels.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "channel_title", "total_videos", "total_views", "total_likes")


def resolve_selections(selections: DataFrame, daily: DataFrame) -> DataFrame:
    """Each saved selection with its snapshot date, range and category mode made explicit.

    ``snapshot_date`` is end_date or the region's newest date; ``range_start`` is
    start_date or snapshot_date minus 7 days. ``mode`` is 'named' (default), 'all'
    (empty list) or 'listed'.
    """
    newest = daily.groupBy("region_code").agg(F.max("ingestion_date").alias("_newest"))
    # One row per region: adaptive execution sees its measured size and broadcasts it.
    sel = selections.join(newest, ["region_code"], "left")
    snap = F.coalesce(F.col("end_date"), F.col("_newest"))
    mode = (F.when(F.col("categories").isNull(), "named")
            .when(F.size("categories") == 0, "all").otherwise("listed"))
    return sel.select("selection_id", "region_code", snap.alias("snapshot_date"),
                      F.coalesce(F.col("start_date"), F.date_sub(snap, DEFAULT_RANGE_DAYS)).alias("range_start"),
                      mode.alias("mode"),
                      F.array_sort(F.array_distinct(F.coalesce("categories", F.array().cast("array<string>"))))
                      .alias("categories")).distinct()


def _passes(mode, categories, name):
    return (F.when(mode == "all", F.lit(True))
            .when(mode == "named", name.isNotNull())
            .otherwise(F.coalesce(F.array_contains(categories, name), F.lit(False))))


def selection_kpis(selections: DataFrame, daily: DataFrame) -> DataFrame:
    """Snapshot KPIs of every saved selection; none for a selection without matching rows.

    Selections that ask the same are answered once, so a popular region's default view
    costs no more than any other.
    """
    asked = ["region_code", "snapshot_date", "mode", "categories"]
    sel = resolve_selections(selections, daily).where(F.col("snapshot_date").isNotNull())
    rows = daily.select("region_code", F.col("ingestion_date").alias("snapshot_date"), "category_name",
                        "total_views", "total_likes", "video_count")
    matched = (sel.select(*asked).distinct().join(rows, ["region_code", "snapshot_date"])
               .where(_passes(F.col("mode"), F.col("categories"), F.col("category_name"))))
    answers = (matched.groupBy(*asked)
               .agg(F.coalesce(F.sum("total_views"), F.lit(0)).cast("long").alias("views"),
                    F.coalesce(F.sum("total_likes"), F.lit(0)).cast("long").alias("likes"),
                    F.coalesce(F.sum("video_count"), F.lit(0)).cast("long").alias("videos")))
    return sel.join(answers, asked).select("selection_id", "snapshot_date", "views", "likes", "videos")


def region_series(daily: DataFrame) -> DataFrame:
    """Per region, its days in one array: each date with a map from category name to views.

    Rows without a name are left out. An array is as long as the region has days, however
    many items and selections there are.
    """
    sums = (daily.where(F.col("category_name").isNotNull())
            .groupBy("region_code", "ingestion_date", "category_name").agg(F.sum("total_views").alias("views")))
    days = sums.groupBy("region_code", "ingestion_date").agg(
        F.map_from_entries(F.collect_list(F.struct("category_name", "views"))).alias("views"))
    return days.groupBy("region_code").agg(F.collect_list(F.struct("ingestion_date", "views")).alias("days"))


def selection_view_series(selections: DataFrame, daily: DataFrame) -> DataFrame:
    """Zero-filled views-over-time rows of every saved selection.

    Each selection meets its region's series once and cuts its own dates and names from
    it. Its rows are then made one after the other, so memory does not grow with their
    number, and an absurd range never expands beyond the dates that exist.
    """
    sel = resolve_selections(selections, daily).join(region_series(daily), "region_code")
    in_range = F.filter("days", lambda d: d["ingestion_date"].between(F.col("range_start"), F.col("snapshot_date")))
    # Few selections fit one task, but their rows are many: rebalancing deals them out.
    cut = sel.select("selection_id", "mode", "categories", in_range.alias("days")).hint("rebalance")
    names = F.array_distinct(F.flatten(F.transform("days", lambda d: F.map_keys(d["views"]))))
    passing = F.filter(names, lambda name: _passes(F.col("mode"), F.col("categories"), name))
    # A date counts when it has one of the selection's names.
    dates = (cut.select("selection_id", passing.alias("names"), F.inline("days"))
             .where(F.arrays_overlap(F.map_keys("views"), "names")))
    return (dates.select("selection_id", "ingestion_date", F.explode("names").alias("category_name"), F.col("views").alias("_views"))
            .select("selection_id", "ingestion_date", "category_name",
                    F.coalesce(F.try_element_at("_views", "category_name"), F.lit(0)).cast("long").alias("views")))


def trend_report(daily: DataFrame, channels: DataFrame, most_liked: DataFrame, region: str,
                 start=None, end=None, categories: list[str] | None = None) -> dict[str, DataFrame]:
    """The dashboard's five results for one selection, as lazy DataFrames.

    ``end`` defaults to the region's newest date and is also the snapshot date;
    ``start`` defaults to end minus 7 days. The top video ignores the category choice
    and the leaderboard ignores dates and categories.
    """
    region_daily = daily.where(F.col("region_code") == region)
    end_col = newest_date_of(daily, region) if end is None else F.lit(end).cast("date")
    start_col = F.date_sub(end_col, DEFAULT_RANGE_DAYS) if start is None else F.lit(start).cast("date")
    snapshot = in_categories(region_daily.where(F.col("ingestion_date") == end_col), categories)
    series = in_categories(region_daily.where(F.col("ingestion_date").between(start_col, end_col)), categories)
    series = series.where(F.col("category_name").isNotNull())
    top = (top_video_card(most_liked.where((F.col("region_code") == region)
                                           & (F.col("ingestion_date") == end_col))))
    return {
        "kpis": snapshot_kpis(snapshot),
        "views_by_category": views_by_category(snapshot),
        "top_video": top,
        "views_pivot": views_matrix(series),
        "leaderboard": channel_leaderboard(channels),
    }
