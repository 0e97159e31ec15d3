"""Jobs on a lake that already holds data: backfills, rebuilds, checks of stored tables, pruned scans."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from trendlake.operators import report
from trendlake.operators import state as state_ops
from trendlake.plans import daily, feed, reports
from trendlake.plans.lake import fresh_lake
from trendlake.sources import tables


def _rows(df):
    return sorted(rows_of_spark(df), key=repr)


def test_rebuild_empties_dates_gone_from_bronze(spark, small_dir):
    items, docs = tables.trending_items(spark, small_dir), tables.category_docs(spark, small_dir)
    lake = fresh_lake(spark, "test-gone")
    daily.rebuild_silver(items, docs, lake)
    dates = daily.silver_dates(spark, lake)
    daily.rebuild_silver(items.where(~F.col("source_file").contains(f"/{dates[0]}/")), docs, lake)
    assert daily.silver_dates(spark, lake) == dates[1:]


def test_quarantined_rows_stay_in_silver(spark, small_dir):
    items, docs = tables.trending_items(spark, small_dir), tables.category_docs(spark, small_dir)
    lake = fresh_lake(spark, "test-quarantine")
    daily.quarantine_and_silver(items, docs, lake)
    assert daily.read_silver(spark, lake).count() == feed.silver(spark, small_dir).count()


def test_one_day_and_one_region_push_a_path_filter(spark, mid_dir, capsys):
    items = tables.trending_items(spark, mid_dir)
    newest = items.agg(F.max(feed.path_date("source_file"))).collect()[0][0]
    day = feed.items_of_dates(items, [newest])
    assert day.count() == items.where(feed.path_date("source_file") == newest).count() > 0
    assert feed.items_of_dates(items, []).count() == 0
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    day.explain("formatted")
    assert "GreaterThanOrEqual(source_file" in capsys.readouterr().out
    feed.silver(spark, mid_dir, region="PL").explain("formatted")
    assert "StringStartsWith(source_file,PL/)" in capsys.readouterr().out


def test_state_ties_do_not_depend_on_merge_order(spark):
    # Made-up rows: equal in instant, views and region, different in title and likes.
    schema = ("region_code string, ingestion_date date, snapshot_time string, video_id string, video_title string, "
              "channel_title string, view_count long, like_count long, comment_count long")
    day = dt.date(2025, 6, 1)
    one, two = (state_ops.video_observations(spark.createDataFrame([("PL", day, "050000", "v", *rest)], schema))
                for rest in [("A", "c", 5, 1, None), ("B", "c", 5, None, 2)])
    merged = [state_ops.merge_video_state(a, b).collect() for a, b in [(one, two), (two, one)]]
    assert merged[0] == merged[1]


def test_views_matrix_fills_zeros_and_keeps_names_apart(spark):
    # Made-up rows: two names that differ only in case, and a category missing on one day.
    days = [dt.date(2025, 6, 1), dt.date(2025, 6, 2)]
    series = spark.createDataFrame([(days[0], "Music", 3), (days[0], "music", 4), (days[1], "music", None)],
                                   "ingestion_date date, category_name string, total_views long")
    got = {r.ingestion_date: r.views for r in report.views_matrix(series).collect()}
    assert got == {days[0]: {"Music": 3, "music": 4}, days[1]: {"Music": 0, "music": 0}}
    assert report.views_matrix(series.where("false")).count() == 0


def test_report_pivot_equals_the_wide_pivot(spark, mid_dir):
    rows = reports.trend_report(spark, mid_dir).where("section = 'views_pivot'").collect()
    got = {r["ingestion_date"]: r["views"] for r in (json.loads(r.row) for r in rows)}
    want = {str(r["ingestion_date"]): {k: v for k, v in r.asDict().items() if k != "ingestion_date"}
            for r in reports.views_pivot(spark, mid_dir).collect()}
    assert got == want
