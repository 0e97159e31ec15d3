"""Edge cases of the gold tables and reports on small made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.operators import gold, report
from trendlake.plans import daily
from trendlake.plans.lake import fresh_lake

DAY = dt.date(2025, 6, 8)


def _silver(spark, rows):
    # Made-up silver rows: (video_id, channel_title, category_name, view_count, like_count).
    full = [("PL", DAY, v, v, None, c, "1", None, views, likes, None, cat, None) for v, c, cat, views, likes in rows]
    return spark.createDataFrame(full, schemas.SILVER)


def test_tie_at_tenth_place_keeps_ten_and_the_lower_title(spark):
    rows = [(f"v{i}", f"ch{i:02d}", "Music", 1000 - i, 1) for i in range(9)]
    rows += [("x", "zeta", "Music", 500, 1), ("y", "alpha", "Music", 500, 1)]
    board = report.channel_leaderboard(gold.channel_performance(_silver(spark, rows))).collect()
    assert len(board) == 10
    assert board[-1].channel_title == "alpha" and board[-1].rank == 10


def test_day_with_no_likes_still_has_a_most_liked_row(spark):
    rows = [("a", "A", "Music", 10, None), ("b", "B", "Music", 30, None)]
    got = gold.daily_most_liked(_silver(spark, rows)).collect()
    assert [(r.video_id, r.like_count) for r in got] == [("b", None)]


def test_null_ids_are_summed_but_not_counted(spark):
    rows = [(None, "A", "Music", 10, 1), ("b", "A", "Music", 30, 2)]
    d = gold.daily_category_performance(_silver(spark, rows)).collect()[0]
    c = gold.channel_performance(_silver(spark, rows)).collect()[0]
    assert (d.total_views, d.video_count) == (40, 1)
    assert (c.total_views, c.total_videos) == (40, 1)


def test_empty_silver_and_missing_gold_read_as_typed_empty_frames(spark):
    lake = fresh_lake(spark, "test-empty")
    assert daily.build_gold(spark, lake).count() == 0
    assert daily.read_daily(spark, lake).schema == schemas.DAILY_CATEGORY_PERFORMANCE
    assert daily.read_silver(spark, lake).count() == 0
    empty = spark.createDataFrame([], schemas.DAILY_CATEGORY_PERFORMANCE)
    assert report.snapshot_kpis(report.region_snapshot(empty, "PL")).count() == 0
    assert report.date_bounds(empty).count() == 0


def test_explicit_categories_match_exactly(spark):
    rows = [("a", "A", "Laughs", 10, 1), ("b", "B", "Laughs ", 30, 2), ("c", "C", None, 5, 0)]
    dly = gold.daily_category_performance(_silver(spark, rows))
    got = report.snapshot_kpis(report.region_snapshot(dly, "PL", DAY, ["Laughs"])).collect()[0]
    assert (got.views, got.videos) == (10, 1)
    opts = [r.category_name for r in report.category_options(dly).orderBy("position").collect()]
    assert opts == ["Laughs", "Laughs "]
    assert report.views_series(dly, "PL", DAY, DAY).where(F.col("category_name").isNull()).count() == 0
