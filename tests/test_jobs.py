"""Jobs that write tables: their results match the DuckDB statements, and reruns,
partition replacement and incremental merges behave as the daily pipeline needs."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of_spark
from trendlake.operators import gold
from trendlake.plans import bronze, daily, erasure, recovery, state
from trendlake.plans.lake import fresh_lake
from trendlake.sources import sinks, tables

PAIRS = {
    "daily_category_performance": daily,
    "silver_to_gold": daily,
    "channel_performance": daily,
    "daily_most_liked_video": daily,
    "late_date_backfill": daily,
    "bronze_quarantine": daily,
    "latest_ingestion_date": daily,
    "channel_performance_merge": state,
    "video_latest_state_upsert": state,
    "video_title_history": state,
    "ingest_trending_pages": bronze,
    "unlanded_runs_backfill": recovery,
    "channel_erasure": erasure,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, feed_dir, name):
    module = PAIRS[name]
    df = getattr(module, name)(spark, feed_dir)
    assert_same(df, duck(feed_dir), getattr(module, f"{name.upper()}_SQL"))


def _without_clock(df):
    return sorted(rows_of_spark(df.drop("processed_timestamp")), key=repr)


def test_silver_rerun_and_partition_replacement(spark, small_dir):
    items = tables.trending_items(spark, small_dir)
    docs = tables.category_docs(spark, small_dir)
    lake = fresh_lake(spark, "test-silver")
    first = _without_clock(daily.rebuild_silver(items, docs, lake))
    again = _without_clock(daily.rebuild_silver(items, docs, lake))
    assert first == again
    dates = sorted(r[0] for r in daily.read_silver(spark, lake).select("ingestion_date").distinct().collect())
    target = dates[len(dates) // 2]
    before_other = _without_clock(daily.read_silver(spark, lake).where(F.col("ingestion_date") != target))
    # A named date without rows is emptied; other dates stay untouched.
    empty = items.where(F.lit(False))
    daily.build_silver(empty, docs, lake, [target])
    after = daily.read_silver(spark, lake)
    assert after.where(F.col("ingestion_date") == target).count() == 0
    assert _without_clock(after.where(F.col("ingestion_date") != target)) == before_other
    # Rows outside the requested dates are refused and the table stays as it was.
    with pytest.raises(sinks.OutOfRangeRows):
        first_day = daily.read_silver(spark, lake).where(F.col("ingestion_date") == dates[0])
        stray = spark.createDataFrame(first_day.collect(), first_day.schema)
        sinks.replace_partitions(stray, lake.silver, [dates[-1]])
    assert _without_clock(daily.read_silver(spark, lake).where(F.col("ingestion_date") != target)) == before_other


def test_bronze_to_silver_uses_newest_valid_folder(spark, mid_dir):
    rows = daily.bronze_to_silver(spark, mid_dir)
    newest = daily.newest_bronze_date(tables.bronze_listing(spark, mid_dir))
    assert {r[0] for r in rows.select("ingestion_date").distinct().collect()} == {newest}
    assert newest < dt.date(9999, 1, 1)


def test_gold_matches_full_recompute_after_backfill(spark, small_dir):
    items = tables.trending_items(spark, small_dir)
    docs = tables.category_docs(spark, small_dir)
    lake = fresh_lake(spark, "test-gold")
    silver = daily.rebuild_silver(items, docs, lake)
    dates = sorted(r[0] for r in silver.select("ingestion_date").distinct().collect())
    for d in dates[-3:]:
        daily.build_gold(spark, lake, [d])
    daily.build_gold(spark, lake, [dates[-1]])
    got = daily.read_daily(spark, lake)
    want = gold.daily_category_performance(silver).where(F.col("ingestion_date").isin(dates[-3:]))
    assert sorted(rows_of_spark(got), key=repr) == sorted(rows_of_spark(want.select(*got.columns)), key=repr)


def test_channel_merge_is_idempotent_and_order_free(spark, small_dir):
    from trendlake.plans.feed import silver
    rows = silver(spark, small_dir, extra=())
    dates = sorted(r[0] for r in rows.select("ingestion_date").distinct().collect())
    lake = fresh_lake(spark, "test-merge")
    for date in dates[len(dates) // 2:] + dates[: len(dates) // 2]:
        state.merge_channel_dates(rows, lake, [date])
    totals = state.merge_channel_dates(rows, lake, dates[:3])
    want = gold.channel_performance(rows)
    assert sorted(rows_of_spark(totals), key=repr) == sorted(rows_of_spark(want.select(*totals.columns)), key=repr)


def test_video_state_older_never_overwrites(spark, small_dir):
    from trendlake.operators import state as state_ops
    from trendlake.plans.feed import silver
    rows = silver(spark, small_dir)
    dates = sorted(r[0] for r in rows.select("ingestion_date").distinct().collect())
    lake = fresh_lake(spark, "test-state")
    late_half = rows.where(F.col("ingestion_date") >= dates[len(dates) // 2])
    early_half = rows.where(F.col("ingestion_date") < dates[len(dates) // 2])
    state.upsert_video_state(late_half, lake)
    state.upsert_video_state(early_half, lake)
    inc = state.upsert_video_state(early_half, lake)
    full = state.upsert_video_state(rows, fresh_lake(spark, "test-state-full"))
    view = state_ops.video_state_view
    assert sorted(rows_of_spark(view(inc)), key=repr) == sorted(rows_of_spark(view(full)), key=repr)


def test_title_history_merges_days_in_any_order(spark, small_dir):
    from trendlake.operators import trends
    from trendlake.plans.feed import silver
    rows = silver(spark, small_dir)
    dates = sorted(r[0] for r in rows.select("ingestion_date").distinct().collect())
    lake = fresh_lake(spark, "test-titles")
    cut = dates[len(dates) // 2]
    # Later days first, then the earlier ones arrive late, then a rerun of one of them.
    state.merge_title_days(rows.where(F.col("ingestion_date") >= cut), lake)
    state.merge_title_days(rows.where(F.col("ingestion_date") < cut), lake)
    merged = state.merge_title_days(rows.where(F.col("ingestion_date") == dates[0]), lake)
    full = trends.title_versions(rows)
    assert sorted(rows_of_spark(merged), key=repr) == sorted(rows_of_spark(full.select(*merged.columns)), key=repr)


def test_title_history_handles_a_late_title_inside_a_version(spark):
    import datetime as dt
    from trendlake.operators import trends
    # Made-up rows: video v is titled A on days 1, 3 and 5; a late file adds title B on day 2.
    base = [("PL", dt.date(2025, 6, d), "v", "A", "050000") for d in (1, 3, 5)]
    late = [("PL", dt.date(2025, 6, 2), "v", "B", "050000")]
    schema = "region_code string, ingestion_date date, video_id string, video_title string, snapshot_time string"
    lake = fresh_lake(spark, "test-titles-late")
    state.merge_title_days(spark.createDataFrame(base, schema), lake)
    merged = state.merge_title_days(spark.createDataFrame(late, schema), lake)
    want = trends.title_versions(spark.createDataFrame(base + late, schema))
    assert [r.video_title for r in merged.orderBy("version").collect()] == ["A", "B", "A"]
    assert sorted(rows_of_spark(merged), key=repr) == sorted(rows_of_spark(want.select(*merged.columns)), key=repr)


def test_relayout_round_trip(spark, small_dir):
    out = bronze.bronze_relayout(spark, small_dir)
    items = tables.trending_items(spark, small_dir)
    want = bronze.relayout_rows(items)
    assert sorted(rows_of_spark(out), key=repr) == sorted(rows_of_spark(want.select(*out.columns)), key=repr)
    parsed = out.select(F.from_json("item_json", "struct<id:string>").alias("j")).where(F.col("j.id").isNotNull())
    assert parsed.count() > 0


def test_title_history_rerun_of_a_shrunk_day(spark):
    import datetime as dt
    from trendlake.operators import trends
    # Made-up rows: day 2 first carries title B for v, then is reprocessed without v.
    schema = "region_code string, ingestion_date date, video_id string, video_title string, snapshot_time string"
    day1 = [("PL", dt.date(2025, 6, 1), "v", "A", "050000")]
    day2 = [("PL", dt.date(2025, 6, 2), "v", "B", "050000"), ("PL", dt.date(2025, 6, 2), "w", "C", "050000")]
    day2_again = [("PL", dt.date(2025, 6, 2), "w", "C", "050000")]
    lake = fresh_lake(spark, "test-titles-shrunk")
    state.merge_title_days(spark.createDataFrame(day1, schema), lake)
    state.merge_title_days(spark.createDataFrame(day2, schema), lake)
    merged = state.merge_title_days(spark.createDataFrame(day2_again, schema), lake)
    want = trends.title_versions(spark.createDataFrame(day1 + day2_again, schema))
    assert sorted(rows_of_spark(merged), key=repr) == sorted(rows_of_spark(want.select(*merged.columns)), key=repr)


def _files(path):
    """The data files of each part of a stored table."""
    root = pathlib.Path(path.removeprefix("file:"))
    return {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in root.glob("part=*")}


def test_merges_leave_untouched_parts_alone(spark):
    # Made-up rows: twenty videos of twenty channels on day 1, one of them again on day 2.
    schema = ("region_code string, ingestion_date date, snapshot_time string, video_id string, video_title string, "
              "channel_title string, view_count long, like_count long, comment_count long")
    row = lambda day, n, title: ("PL", dt.date(2025, 6, day), "050000", f"v{n}", title, f"c{n}", 10 * day, None, 1)
    day1 = spark.createDataFrame([row(1, n, "A") for n in range(20)], schema)
    day2 = spark.createDataFrame([row(2, 7, "B")], schema)
    lake = fresh_lake(spark, "test-parts", state_parts=5)
    roots = [lake.video_state, lake.title_history, lake.title_observations, lake.channel_totals]
    before = None
    for rows, date in [(day1, dt.date(2025, 6, 1)), (day2, dt.date(2025, 6, 2))]:
        state.upsert_video_state(rows, lake)
        state.merge_title_days(rows, lake)
        totals = state.merge_channel_dates(rows, lake, [date])
        before, after = before or [_files(r) for r in roots], [_files(r) for r in roots]
    for old, new in zip(before, after):
        assert len(old) > 1 and sum(old[p] != new[p] for p in old) == 1
    assert {r.channel_title: r.total_views for r in totals.collect()} == {f"c{n}": 30 if n == 7 else 10 for n in range(20)}


def test_channel_merge_of_a_shrunk_date(spark):
    # Made-up rows: channel b vanishes when day 2 is processed again; a channel without counts has no sums.
    schema = "ingestion_date date, channel_title string, video_id string, view_count long, like_count long"
    first, second = dt.date(2025, 5, 31), dt.date(2025, 6, 1)
    rows = [(first, "a", "v", 1, None), (second, "a", "v", 2, None), (second, "b", "w", 5, 5), (second, None, None, None, None)]
    lake = fresh_lake(spark, "test-shrunk", state_parts=3)
    full = spark.createDataFrame(rows, schema)
    for date in (second, first):
        totals = state.merge_channel_dates(full, lake, [date])
    assert set(map(tuple, totals.collect())) == {("a", 2, 3, None), ("b", 1, 5, 5), (None, 0, None, None)}
    totals = state.merge_channel_dates(full.where("channel_title = 'a'"), lake, [second])
    assert set(map(tuple, totals.collect())) == {("a", 2, 3, None)}
