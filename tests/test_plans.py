"""The physical plans use the strategies the design relies on at scale."""

from trendlake.operators import gold
from trendlake.plans import feed, reports




def test_category_join_is_broadcast_and_aggregation_partial(spark, small_dir):
    df = feed.newest_day_category_performance(spark, small_dir)
    text = df._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in text
    assert "partial_sum" in text


def test_scan_reads_only_needed_nested_fields(spark, small_dir, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    feed.newest_day_category_performance(spark, small_dir).explain("formatted")
    text = capsys.readouterr().out
    assert "snippet:struct<categoryId:string>" in text
    assert "description" not in text


def test_most_liked_limits_each_group_before_the_shuffle(spark, small_dir):
    df = gold.daily_most_liked(feed.silver(spark, small_dir, extra=()))
    assert "WindowGroupLimit" in df._jdf.queryExecution().toString()


def test_leaderboard_is_a_bounded_top_k(spark, small_dir):
    df = reports.channel_leaderboard(spark, small_dir)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().toString()


def test_silver_table_date_filter_prunes_partitions(spark, small_dir, capsys):
    import datetime as dt

    from pyspark.sql import functions as F

    from trendlake.plans import daily
    from trendlake.plans.lake import fresh_lake
    from trendlake.sources import tables
    lake = fresh_lake(spark, "test-prune")
    daily.rebuild_silver(tables.trending_items(spark, small_dir), tables.category_docs(spark, small_dir), lake)
    rows = daily.read_silver(spark, lake).where(F.col("ingestion_date") == dt.date(2025, 8, 1))
    gold.daily_category_performance(rows).explain("formatted")
    text = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(ingestion_date" in text and "2025-08-01" in text


def test_selection_series_makes_its_rows_without_sorting_or_grouping_them(spark, small_dir):
    df = reports.selection_view_series(spark, small_dir)
    above = df._jdf.queryExecution().executedPlan().toString().split("REBALANCE_PARTITIONS_BY_NONE")[0]
    assert "Generate" in above
    assert not any(step in above for step in ("Join", "Aggregate", "Sort", "Window"))
