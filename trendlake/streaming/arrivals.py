"""Raw API pages to current bronze, silver and daily totals, in whatever order pages arrive.

Pages reach storage out of order, days late, more than once or never. Every arriving page is
stored first. Then the days it touches are worked out anew from all pages stored for them:
the day's bronze items, its silver rows and its category totals. A region's day is the unit:
it is replaced as a whole, so a late page corrects what was published without it, a page
delivered again changes nothing, and a batch that is repeated after a stop writes the same
again. The work of a batch follows the days it touches, not the length of the history.

A fetch run asks for its pages one after another; they must lie less than a day apart, since
only the days beside a page's own are searched for the rest of its run. The checkpoint and
the lake belong together: a stream started with a new checkpoint needs a new lake.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendlake import schemas
from trendlake.functions.parsing import path_date, path_region, utc_date
from trendlake.operators import gold
from trendlake.operators.pages import landed_items
from trendlake.operators.silver import silver_rows
from trendlake.plans.lake import Lake
from trendlake.session import cut_lineage
from trendlake.sources import sinks
from trendlake.sources.tables import read_table

DAY = ["region_code", "ingestion_date"]
STORED_PAGES = T.StructType([*schemas.PAGE_ARRIVALS.fields, T.StructField("fetch_date", T.DateType())])
LANDED_ITEMS = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("item_no", T.IntegerType()),
                             *schemas.TRENDING_ITEMS.fields,
                             T.StructField("region_code", T.StringType()), T.StructField("ingestion_date", T.DateType())])


def arrivals_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pages as they reach storage, landing as Parquet files."""
    reader = spark.readStream.schema(schemas.PAGE_ARRIVALS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def first_arrivals(pages: DataFrame) -> DataFrame:
    """Each page of a run once, as it first arrived."""
    first = Window.partitionBy("run_id", "page_no").orderBy("arrived_at", "fetched_at", "status", "body")
    return pages.withColumn("_arrival", F.row_number().over(first)).where(F.col("_arrival") == 1).drop("_arrival")


def _beside(dates: set[dt.date]) -> list[dt.date]:
    """The dates with the day before and after each."""
    return sorted({date + dt.timedelta(days) for date in dates for days in (-1, 0, 1)})


def _of_days(table: DataFrame, days: list[tuple[str, dt.date]]) -> DataFrame:
    """Rows of the named region and date pairs; both filters also prune the table's folders."""
    regions, dates = sorted({region for region, _ in days}), sorted({date for _, date in days})
    wanted = table.sparkSession.createDataFrame(days, "region_code string, ingestion_date date")
    near = table.where(F.col("region_code").isin(regions) & F.col("ingestion_date").isin(dates))
    return near.join(F.broadcast(wanted), DAY, "left_semi")


def absorb(pages: DataFrame, batch_id: int, docs: DataFrame, lake: Lake) -> None:
    """Store a batch of arriving pages and bring the days they touch up to date."""
    spark = pages.sparkSession
    batch = cut_lineage(pages.withColumn("fetch_date", utc_date("fetched_at")).withColumn("batch_id", F.lit(batch_id).cast("long")))
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("fetch_date", "batch_id").parquet(lake.arrived_pages))
    fetched = {row[0] for row in batch.select("fetch_date").distinct().collect()}
    if not fetched:
        return
    stored = read_table(spark, lake.arrived_pages, STORED_PAGES)
    # A run is dated by its earliest page, which may just have come: any day of its pages may gain or lose the run.
    touched = (stored.where(F.col("fetch_date").isin(_beside(fetched))).join(batch.select("run_id").distinct(), "run_id", "left_semi")
               .select("region_code", "fetch_date").distinct().collect())
    rebuild_days(spark, lake, docs, sorted((row[0], row[1]) for row in touched))


def rebuild_days(spark: SparkSession, lake: Lake, docs: DataFrame, days: list[tuple[str, dt.date]]) -> None:
    """Bronze items, silver rows and category totals of the given regions' days, from their stored pages."""
    near = F.col("fetch_date").isin(_beside({date for _, date in days})) & F.col("region_code").isin(sorted({r for r, _ in days}))
    pages = first_arrivals(read_table(spark, lake.arrived_pages, STORED_PAGES).where(near))
    items = landed_items(pages).withColumns({"region_code": path_region("source_file"), "ingestion_date": path_date("source_file")})
    sinks.replace_region_days(_of_days(items, days), lake.arrived_items, days)
    landed = _of_days(read_table(spark, lake.arrived_items, LANDED_ITEMS), days)
    sinks.replace_region_days(silver_rows(landed.drop(*DAY), docs), lake.arrived_silver, days)
    silver = _of_days(read_table(spark, lake.arrived_silver, schemas.SILVER_STORED), days)
    sinks.replace_region_days(gold.daily_category_performance(silver), lake.arrived_daily, days)


def start_arrivals(pages: DataFrame, docs: DataFrame, lake: Lake, checkpoint: str) -> StreamingQuery:
    """Keep the lake current while pages arrive."""
    return (pages.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: absorb(df, batch_id, docs, lake)).start())


def daily_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """The category totals of every region and day, as of the pages that have arrived."""
    return read_table(spark, lake.arrived_daily, schemas.DAILY_CATEGORY_PERFORMANCE, missing_ok=True)
