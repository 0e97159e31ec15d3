"""Recover fetch runs that were never landed and survive only as raw API pages.

Each such run becomes a bronze snapshot under the path it should have had, replacing what
stands there. Silver and both daily gold tables are then refreshed for exactly the dates that
received a run, and the channel totals over all of silver. A second run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake import schemas
from trendlake.functions.parsing import path_date
from trendlake.operators import pages as page_ops
from trendlake.plans import daily
from trendlake.plans.feed import SILVER_SQL_CTES
from trendlake.plans.lake import Lake, fresh_lake
from trendlake.plans.pages import LANDED_SQL
from trendlake.session import cut_lineage
from trendlake.sources import sinks, tables

RECOVERED = T.StructType([*schemas.TRENDING_ITEMS.fields, T.StructField("ingestion_date", T.DateType())])


def read_recovered(spark: SparkSession, lake: Lake) -> DataFrame:
    """The bronze items of all recovered runs."""
    return tables.read_table(spark, lake.recovered_items, RECOVERED, missing_ok=True)


def with_recovered(items: DataFrame, lake: Lake) -> DataFrame:
    """Bronze as it stands after recovery: recovered snapshots take the place of items of the same path."""
    recovered = read_recovered(items.sparkSession, lake).drop("ingestion_date")
    paths = recovered.select("source_file").distinct()
    return items.join(paths, "source_file", "left_anti").select(*recovered.columns).unionByName(recovered)


def land_recovered(pages: DataFrame, lake: Lake) -> list:
    """Land the runs' items as bronze snapshots; returns the dates that received one.

    Of several runs for one path the greatest id counts. Snapshots recovered earlier stay, unless a
    run of the same path replaces them.
    """
    spark = pages.sparkSession
    landed = cut_lineage(page_ops.one_run_per_path(page_ops.landed_items(pages)).select(*schemas.TRENDING_ITEMS.fieldNames())
                         .withColumn("ingestion_date", path_date("source_file")))
    dates = sorted(row[0] for row in landed.select("ingestion_date").distinct().collect())
    if not dates:
        return []
    earlier = read_recovered(spark, lake).where(F.col("ingestion_date").isin(dates))
    kept = cut_lineage(earlier.join(landed.select("source_file").distinct(), "source_file", "left_anti").select(*landed.columns))
    sinks.replace_partitions(landed.unionByName(kept), lake.recovered_items, dates)
    return dates


def recover_runs(pages: DataFrame, items: DataFrame, docs: DataFrame, lake: Lake) -> DataFrame:
    """Land the runs of ``pages`` and refresh the lake for their dates; returns those dates' category totals.

    ``items`` is the landed bronze so far. Without a run that has items nothing changes.
    """
    spark = pages.sparkSession
    dates = land_recovered(pages, lake)
    if not dates:
        return spark.createDataFrame([], schemas.DAILY_CATEGORY_PERFORMANCE)
    daily.build_silver(with_recovered(items, lake), docs, lake, dates)
    return daily.build_gold(spark, lake, dates)


def unlanded_runs_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a lake that was built from the landed snapshots up to date with the runs that only left raw pages."""
    lake = fresh_lake(spark, "unlanded_runs_backfill")
    items, docs = tables.trending_items(spark, data_dir), tables.category_docs(spark, data_dir)
    daily.rebuild_silver(items, docs, lake)
    daily.build_gold(spark, lake, daily.silver_dates(spark, lake))
    return recover_runs(tables.api_pages(spark, data_dir), items, docs, lake)


# The landed runs beside the snapshots of other paths; the view of the same name holds bronze before.
UNLANDED_RUNS_BACKFILL_SQL = LANDED_SQL + """,
last AS (SELECT source_file, max(run_id) AS run_id FROM landed GROUP BY source_file),
trending_items AS (
  SELECT source_file, id, snippet, statistics, contentDetails FROM memory.main.trending_items
  WHERE source_file NOT IN (SELECT source_file FROM landed)
  UNION ALL BY NAME
  SELECT source_file, j.id AS id, j.snippet AS snippet, j.statistics AS statistics, j.contentDetails AS contentDetails
  FROM landed JOIN last USING (source_file, run_id)),""" + SILVER_SQL_CTES + """
SELECT * FROM daily WHERE ingestion_date IN (SELECT CAST(split_part(source_file, '/', 2) AS DATE) FROM landed)"""

ARRIVING_PAGES_TO_GOLD_SQL = """
WITH api_pages AS (SELECT DISTINCT ON (run_id, page_no) * FROM page_arrivals ORDER BY run_id, page_no, arrived_at),""" + \
    LANDED_SQL.removeprefix("\nWITH") + """,
trending_items AS (SELECT source_file, j.id AS id, j.snippet AS snippet, j.statistics AS statistics,
                     j.contentDetails AS contentDetails FROM landed),""" + SILVER_SQL_CTES + """
SELECT * FROM daily"""
