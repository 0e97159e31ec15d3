"""Stored API pages flow through landing, the bronze reader, silver and gold."""

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from trendlake.operators import gold
from trendlake.operators import pages as page_ops
from trendlake.plans import bronze as bronze_jobs
from trendlake.plans import daily
from trendlake.plans.lake import fresh_lake
from trendlake.sources import bronze, tables


def test_pages_to_gold(spark, mid_dir):
    pages = tables.api_pages(spark, mid_dir)
    docs = tables.category_docs(spark, mid_dir)
    lake = fresh_lake(spark, "test-e2e")
    landed = bronze_jobs.land_runs(pages, lake.landed_runs)
    items = bronze.read_snapshot_lines(spark, lake.landed_runs)
    assert items.count() == landed.count() == page_ops.page_items(pages).count()
    dates = [r[0] for r in items.select(F.to_date(F.regexp_extract("source_file", r"/(\d{4}-\d{2}-\d{2})/", 1))
                                        .alias("d")).distinct().collect()]
    silver = daily.build_silver(items, docs, lake, dates)
    gold_rows = daily.build_gold(spark, lake, dates)
    assert silver.count() >= items.count()
    want = gold.daily_category_performance(silver)
    assert sorted(rows_of_spark(gold_rows), key=repr) == sorted(rows_of_spark(want.select(*gold_rows.columns)),
                                                                key=repr)
    views = silver.agg(F.sum("view_count")).collect()[0][0]
    assert views == gold_rows.agg(F.sum("total_views")).collect()[0][0]
