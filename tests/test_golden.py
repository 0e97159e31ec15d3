"""The seven-item golden feed: gold tables and report values on two small made-up days.

The items are invented for the test: three channels, one category id missing from the
document, hidden likes and disabled comments, and a video seen in two runs of a day.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.operators import gold, report
from trendlake.operators.silver import silver_rows

ITEMS = [
    ("2025-06-07", "050000", "a", "Alfa", "10", "3000000000", "50", "5"),
    ("2025-06-07", "050000", "b", "Beta", "20", "200", "50", None),
    ("2025-06-07", "050000", "c", "Beta", "99", "30", None, "1"),
    ("2025-06-08", "050000", "a", "Alfa", "10", "3000000100", "60", "6"),
    ("2025-06-08", "050000", "c", "Beta", "99", "40", "90", "2"),
    ("2025-06-08", "050000", "d", "Gamma", "1", "400", None, None),
    ("2025-06-08", "170000", "a", "Alfa", "10", "3000000200", "70", "7"),
]
CATEGORIES = [("1", "Film & Animation"), ("10", "Music"), ("20", "Gaming")]
JUNE_7, JUNE_8 = dt.date(2025, 6, 7), dt.date(2025, 6, 8)


@pytest.fixture(scope="module")
def silver(spark):
    rows = []
    for date, time, vid, channel, cat, views, likes, comments in ITEMS:
        title = "Zażółć" if vid == "a" else vid
        tags = ["pl", "pop"] if vid == "a" else None
        rows.append((f"PL/{date}/trending_videos_{time}.json", dt.datetime(2025, 6, 9), "v", f"e-{vid}-{date}-{time}",
                     vid, ("2025-06-01T12:00:00Z", None, title, None, channel, cat, tags, None),
                     (views, likes, "0", comments), ("PT3M", None, None, None)))
    items = spark.createDataFrame(rows, schemas.TRENDING_ITEMS)
    docs = spark.createDataFrame([("PL", "x", [(i, (t, True)) for i, t in CATEGORIES])], schemas.CATEGORY_DOCS)
    return silver_rows(items, docs, dt.datetime(2025, 6, 9)).cache()


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_daily_category_performance(silver):
    got = _rows(gold.daily_category_performance(silver), "ingestion_date", "category_name", "total_views",
                "total_likes", "total_comments", "video_count")
    want = [(JUNE_7, "Gaming", 200, 50, None, 1), (JUNE_7, "Music", 3000000000, 50, 5, 1), (JUNE_7, None, 30, None, 1, 1),
            (JUNE_8, "Film & Animation", 400, None, None, 1), (JUNE_8, "Music", 6000000300, 130, 13, 2),
            (JUNE_8, None, 40, 90, 2, 1)]
    assert got == sorted(want, key=repr)


def test_channel_leaderboard_order(silver):
    got = [tuple(r) for r in report.channel_leaderboard(gold.channel_performance(silver))
           .select("channel_title", "total_videos", "total_views", "total_likes").collect()]
    assert got == [("Alfa", 3, 9000000300, 180), ("Gamma", 1, 400, None), ("Beta", 3, 270, 140)]


def test_most_liked_breaks_ties_on_views(silver):
    got = _rows(gold.daily_most_liked(silver), "ingestion_date", "video_id", "category_name", "view_count",
                "like_count")
    assert got == [(JUNE_7, "a", "Music", 3000000000, 50), (JUNE_8, "c", None, 40, 90)]


@pytest.mark.parametrize("categories,want", [
    (None, (6000000700, 130, 3)),
    ([], (6000000740, 220, 4)),
    (["Film & Animation"], (400, 0, 1)),
])
def test_snapshot_kpis(silver, categories, want):
    daily = gold.daily_category_performance(silver)
    got = report.snapshot_kpis(report.region_snapshot(daily, "PL", JUNE_8, categories)).collect()
    assert [(r.views, r.likes, r.videos) for r in got] == [want]


def test_views_pivot_default_range(silver):
    daily = gold.daily_category_performance(silver)
    series = report.views_series(daily, "PL", JUNE_8 - dt.timedelta(days=7), JUNE_8)
    got = [tuple(r) for r in report.views_pivot(series).collect()]
    assert report.views_pivot(series).columns == ["ingestion_date", "Film & Animation", "Gaming", "Music"]
    assert got == [(JUNE_7, 0, 200, 3000000000), (JUNE_8, 400, 0, 6000000300)]


def test_top_video_card_label_and_link(silver):
    card = report.top_video_card(gold.daily_most_liked(silver)).where(F.col("ingestion_date") == JUNE_7).collect()[0]
    assert card.date_label == "June 07, 2025"
    assert card.likes_text == "50"
    assert card.watch_url == "https://video.example/watch?v=a"


def test_empty_snapshot_has_no_kpis(silver):
    daily = gold.daily_category_performance(silver)
    assert report.snapshot_kpis(report.region_snapshot(daily, "PL", dt.date(2025, 6, 1))).count() == 0
