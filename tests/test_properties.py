"""Properties of the pipeline: picks do not depend on input order, totals agree across layers."""

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from trendlake.operators import gold, report, trends
from trendlake.operators.silver import silver_rows
from trendlake.sources import tables


def _silver(spark, data_dir, shuffled):
    items = tables.trending_items(spark, data_dir)
    if shuffled:
        items = items.repartition(13, F.xxhash64("etag", "source_file")).sortWithinPartitions(F.rand(7))
    return silver_rows(items, tables.category_docs(spark, data_dir), None)


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b.select(*a.columns)), key=repr)


def test_picks_do_not_depend_on_input_order(spark, mid_dir):
    plain, shuffled = _silver(spark, mid_dir, False), _silver(spark, mid_dir, True)
    _same(gold.daily_most_liked(plain), gold.daily_most_liked(shuffled))
    _same(trends.dedup_latest_snapshot(plain), trends.dedup_latest_snapshot(shuffled))
    _same(trends.top_videos_per_category_day(plain), trends.top_videos_per_category_day(shuffled))
    _same(report.channel_leaderboard(gold.channel_performance(plain)),
          report.channel_leaderboard(gold.channel_performance(shuffled)))


def test_layers_agree_on_totals(spark, mid_dir):
    rows = _silver(spark, mid_dir, False)
    silver_views, silver_entries = rows.agg(F.sum("view_count"), F.count("video_id")).collect()[0]
    daily_views, daily_entries = gold.daily_category_performance(rows).agg(
        F.sum("total_views"), F.sum("video_count")).collect()[0]
    channel_views, channel_entries = gold.channel_performance(rows).agg(
        F.sum("total_views"), F.sum("total_videos")).collect()[0]
    assert silver_views == daily_views == channel_views
    assert silver_entries == daily_entries == channel_entries
