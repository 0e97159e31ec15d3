"""Raw pages to silver and gold: recovered runs, and pages that arrive in any order.

All pages are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from trendlake import schemas
from trendlake.plans import daily, recovery
from trendlake.plans.lake import fresh_lake
from trendlake.streaming import arrivals

UTC = dt.timezone.utc


def _body(ids, token=None, views="10"):
    items = [{"id": i, "snippet": {"title": f"Title {i} ✨", "categoryId": "1", "channelTitle": "c"}, "statistics": {"viewCount": views}}
             for i in ids]
    return json.dumps({"items": items} | ({"nextPageToken": token} if token is not None else {}), ensure_ascii=False)


def _at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([("PL", "e", [("1", ("Music", True))])], schemas.CATEGORY_DOCS)


def _totals(df):
    return sorted((r["region_code"], str(r["ingestion_date"]), r["category_name"], r["total_views"], r["video_count"]) for r in df.collect())


# A run whose first page, fetched just before midnight, comes last; a page delivered again with another body; a failed run.
ARRIVALS = [
    ("night", "PL", _at("2025-06-02 00:00:01"), _at("2025-06-02 00:01:00"), 2, 200, _body(["b"])),
    ("noon", "PL", _at("2025-06-02 12:00:00"), _at("2025-06-02 12:01:00"), 1, 200, _body(["x", "y"])),
    ("noon", "PL", _at("2025-06-02 12:00:00"), _at("2025-06-03 12:01:00"), 1, 200, _body(["x", "y", "z"])),
    ("failed", "PL", _at("2025-06-04 12:00:00"), _at("2025-06-04 12:01:00"), 1, 500, None),
    ("night", "PL", _at("2025-06-01 23:59:59"), _at("2025-06-05 00:00:00"), 1, 200, _body(["a"], "next")),
]
WANTED = [("PL", "2025-06-01", "Music", 20, 2), ("PL", "2025-06-02", "Music", 20, 2)]


@pytest.mark.parametrize("batches", [[[0, 1], [2, 3], [4]], [[3], [4, 2, 0], [1]]])
def test_pages_in_any_order(spark, docs, batches):
    lake = fresh_lake(spark, "test-arrivals")
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame([ARRIVALS[i] for i in rows], schemas.PAGE_ARRIVALS)
        arrivals.absorb(batch, number, docs, lake)
    # The last batch is repeated, as after a stop.
    arrivals.absorb(batch, number, docs, lake)
    assert _totals(arrivals.daily_totals(spark, lake)) == WANTED
    landed = arrivals.read_table(spark, lake.arrived_items, arrivals.LANDED_ITEMS)
    assert {(r["source_file"], r["id"]) for r in landed.collect()} == {
        ("PL/2025-06-01/trending_videos_235959.json", "a"), ("PL/2025-06-01/trending_videos_235959.json", "b"),
        ("PL/2025-06-02/trending_videos_120000.json", "x"), ("PL/2025-06-02/trending_videos_120000.json", "y")}


def test_a_late_first_page_moves_its_run_to_the_day_before(spark, docs):
    lake = fresh_lake(spark, "test-arrivals")
    first = [("r", "PL", _at("2025-06-02 00:00:01"), _at("2025-06-02 00:01:00"), 1, 200, _body(["b"], "next"))]
    arrivals.absorb(spark.createDataFrame(first, schemas.PAGE_ARRIVALS), 0, docs, lake)
    assert _totals(arrivals.daily_totals(spark, lake)) == [("PL", "2025-06-02", "Music", 10, 1)]
    late = [("r", "PL", _at("2025-06-01 23:59:58"), _at("2025-06-03 00:01:00"), 2, 200, _body(["c"]))]
    arrivals.absorb(spark.createDataFrame(late, schemas.PAGE_ARRIVALS), 1, docs, lake)
    assert _totals(arrivals.daily_totals(spark, lake)) == [("PL", "2025-06-01", "Music", 20, 2)]


def _item(path, video, views):
    return (path, _at("2025-06-01 06:00:00"), "k", video, video, (None, None, "t", None, "c", "1", None, None), (views, None, None, None), None)


def test_recovered_runs_replace_their_path_and_touch_only_their_dates(spark, docs):
    lake = fresh_lake(spark, "test-recovery")
    items = spark.createDataFrame([
        _item("PL/2025-06-01/trending_videos_050000.json", "old", "1"), _item("PL/2025-06-01/trending_videos_110000.json", "kept", "2"),
        _item("PL/2025-06-02/trending_videos_050000.json", "other", "4")], schemas.TRENDING_ITEMS)
    daily.rebuild_silver(items, docs, lake)
    daily.build_gold(spark, lake, daily.silver_dates(spark, lake))
    pages = spark.createDataFrame([
        ("run-1", "PL", _at("2025-06-01 05:00:00"), 1, 200, _body(["first"], views="100")),
        ("run-2", "PL", _at("2025-06-01 05:00:00"), 1, 200, _body(["new", "new"], views="8")),
        ("run-3", "PL", _at("2025-06-02 05:00:00"), 2, 200, _body(["no first page"]))], schemas.API_PAGES)
    want = [("PL", "2025-06-01", "Music", 18, 3)]
    assert _totals(recovery.recover_runs(pages, items, docs, lake)) == want
    once = sorted(rows_of_spark(daily.read_silver(spark, lake).drop("processed_timestamp")), key=repr)
    assert _totals(recovery.recover_runs(pages, items, docs, lake)) == want
    assert sorted(rows_of_spark(daily.read_silver(spark, lake).drop("processed_timestamp")), key=repr) == once
    assert _totals(daily.read_daily(spark, lake)) == [*want, ("PL", "2025-06-02", "Music", 4, 1)]
    assert [tuple(r) for r in daily.read_channels(spark, lake).collect()] == [("c", 4, 22, None)]
    # Another run of the same day joins the recovered ones.
    more = spark.createDataFrame([("run-4", "PL", _at("2025-06-01 20:00:00"), 1, 200, _body(["more"]))], schemas.API_PAGES)
    assert _totals(recovery.recover_runs(more, items, docs, lake)) == [("PL", "2025-06-01", "Music", 28, 4)]
    assert recovery.recover_runs(pages.where(F.col("run_id") == "run-3"), items, docs, lake).count() == 0


def test_a_video_without_a_readable_run_time_keeps_its_first_snapshot(spark):
    from trendlake.operators import trends
    rows = [("PL", dt.date(2025, 6, d), t, "v", None) for d, t in ((1, None), (3, "050000"), (4, "050000"))]
    silver = spark.createDataFrame(rows, "region_code string, ingestion_date date, snapshot_time string, video_id string, publish_timestamp timestamp")
    assert str(trends.time_to_trend(silver).first()["first_seen_at"]) == "2025-06-03 05:00:00"
