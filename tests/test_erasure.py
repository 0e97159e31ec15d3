"""Erasing a channel: only its rows go, other dates keep their files, and a stopped erasure can run again.

All rows are made up for the test.
"""

import datetime as dt
import pathlib

import pytest

from trendlake.plans import daily, erasure
from trendlake.plans.lake import fresh_lake
from trendlake.schemas import CATEGORY_DOCS, TRENDING_ITEMS
from trendlake.sources import sinks

FIRST, SECOND, THIRD = (dt.date(2025, 6, d) for d in (1, 2, 3))


def _item(folder, video, channel, title="Same title", views="10"):
    values = {"source_file": f"PL/{folder}/trending_videos_050000.json", "id": video, "etag": str(video), "kind": "video",
              "landed_at": dt.datetime(2025, 6, 4), "statistics": {"viewCount": views},
              "snippet": None if channel == "no snippet" else {"channelId": channel, "channelTitle": title}}
    return tuple(values.get(f) for f in TRENDING_ITEMS.fieldNames())


@pytest.fixture
def lake(spark):
    rows = [_item(FIRST, "a", "gone"), _item(FIRST, "a", "gone"), _item(FIRST, "b", "stays"), _item(FIRST, "c", None),
            _item(FIRST, "d", "no snippet"), _item(SECOND, "a", "gone"), _item(THIRD, "b", "stays"),
            _item("backup", "a", "gone"), _item("backup", "b", "GONE")]
    lake = fresh_lake(spark, "test-erasure")
    items = spark.createDataFrame(rows, TRENDING_ITEMS)
    erasure.store_bronze(items, lake)
    daily.rebuild_silver(items, _docs(spark), lake)
    daily.build_gold(spark, lake, daily.silver_dates(spark, lake))
    return lake


def _docs(spark):
    return spark.createDataFrame([], CATEGORY_DOCS)


def _files(path, date):
    return sorted(f.name for f in pathlib.Path(path.removeprefix("file:")).glob(f"ingestion_date={date}/*.parquet"))


def _check(spark, lake):
    left = spark.read.parquet(lake.bronze_items).select("source_file", "id").collect()
    assert sorted((r.source_file.split("/")[1], r.id) for r in left) == [
        (str(FIRST), "b"), (str(FIRST), "c"), (str(FIRST), "d"), (str(THIRD), "b"), ("backup", "b")]
    assert sorted((r.ingestion_date, r.video_id) for r in daily.read_silver(spark, lake).collect()) == [
        (FIRST, "b"), (FIRST, "c"), (FIRST, "d"), (THIRD, "b")]
    assert {r.ingestion_date: r.total_views for r in daily.read_daily(spark, lake).collect()} == {FIRST: 30, THIRD: 10}
    assert {r.ingestion_date for r in daily.read_most_liked(spark, lake).collect()} == {FIRST, THIRD}
    assert {r.channel_title: r.total_videos for r in daily.read_channels(spark, lake).collect()} == {"Same title": 3, None: 1}


def test_erases_one_channel_everywhere(spark, lake):
    tables = [lake.bronze_items, lake.silver, lake.daily, lake.most_liked]
    before = [_files(t, THIRD) for t in tables]
    report = erasure.erase_channel(spark, lake, _docs(spark), "gone")
    _check(spark, lake)
    assert all(before) and before == [_files(t, THIRD) for t in tables]
    assert {(r.ingestion_date, r.erased_entries, r.total_views, r.video_count) for r in report.collect()} == {
        (FIRST, 2, 30, 3), (SECOND, 1, None, 0)}
    assert erasure.erase_channel(spark, lake, _docs(spark), "gone").count() == 0
    _check(spark, lake)


def test_a_stopped_erasure_runs_again(spark, lake, monkeypatch):
    replace = sinks.replace_partitions

    def stops_at_bronze(df, path, *args):
        if path == lake.bronze_items:
            raise RuntimeError("stopped")
        return replace(df, path, *args)

    monkeypatch.setattr(sinks, "replace_partitions", stops_at_bronze)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_channel(spark, lake, _docs(spark), "gone")
    monkeypatch.undo()
    report = erasure.erase_channel(spark, lake, _docs(spark), "gone")
    _check(spark, lake)
    assert sum(r.erased_entries for r in report.collect()) == 3


def test_only_the_first_write_deals_items_out_by_date(spark, monkeypatch, tmp_path):
    rows = [_item(FIRST, "a", erasure.CHANNEL_ID), _item(FIRST, "b", "stays"), _item(SECOND, "b", "stays")]
    spark.createDataFrame(rows, TRENDING_ITEMS).write.parquet(str(tmp_path / "trending_items.parquet"))
    _docs(spark).write.parquet(str(tmp_path / "category_docs.parquet"))
    dealt, frame = [], type(spark.range(0))
    hint = frame.hint

    def noted(df, *args):
        dealt.append(df.columns)
        return hint(df, *args)

    monkeypatch.setattr(frame, "hint", noted)
    assert erasure.channel_erasure(spark, str(tmp_path)).count() == 1
    # Whole items and silver rows have tags or a snippet; the gold tables, which are small, have neither.
    assert sum("snippet" in columns or "tags" in columns for columns in dealt) == 1
