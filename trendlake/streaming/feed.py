"""Streaming versions of the feed's jobs.

Sources are folders that files land in; Spark tracks the files it has read in each
query's checkpoint, so a restarted query resumes where it stopped.

* ``start_silver``: bronze items to silver through the exactly-once file sink,
  appended partitioned by ingestion date; late files simply join their own date.
* ``start_daily_totals``: each batch's sums, logged by date and added up on reading, so
  late files count whenever they come.
* ``start_channel_totals``: a stateful aggregation in update mode whose changed groups go
  to an upsert log.
* ``start_most_liked``: each batch's best entry per region and day is merged with the
  stored best under the same total order, so a better entry replaces the day's row;
  its log is partitioned by date, so a batch reads only the dates it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake import schemas
from trendlake.operators import gold
from trendlake.operators.silver import silver_rows
from trendlake.session import cut_lineage
from trendlake.sources.tables import read_table
from trendlake.streaming import upserts

DAILY_KEYS = ["region_code", "ingestion_date", "category_name"]


def items_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze items landing as Parquet files in ``landing``, read in arrival order."""
    reader = spark.readStream.schema(schemas.TRENDING_ITEMS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def silver_stream(items: DataFrame, docs: DataFrame) -> DataFrame:
    """Silver rows of streaming bronze items; the category documents are a static dimension.

    ``processed_timestamp`` is the micro-batch's clock.
    """
    return silver_rows(items, docs, None, extra=())


def start_silver(items: DataFrame, docs: DataFrame, silver_path: str, checkpoint: str) -> StreamingQuery:
    """Append silver rows to a date-partitioned table with exactly-once file commits."""
    return (silver_stream(items, docs).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).partitionBy("ingestion_date")
            .outputMode("append").start(silver_path))


def start_daily_totals(items: DataFrame, docs: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Daily category totals of each micro-batch, logged by date; ``daily_totals_table`` adds them up.

    A file counts whenever it arrives: no state waits for a date, so none is ever closed.
    """
    return (silver_stream(items, docs).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: upserts.write_batch(
                gold.daily_category_performance(df), out_root, batch_id, by=("ingestion_date",)))
            .start())


def start_channel_totals(items: DataFrame, docs: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Running all-time channel totals kept current in an upsert log."""
    totals = gold.channel_performance(silver_stream(items, docs))
    return (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: upserts.upsert_batch(
                df, out_root, batch_id, schemas.CHANNEL_PERFORMANCE, ["channel_title"]))
            .start())


def merge_most_liked(batch: DataFrame, out_root: str, batch_id: int) -> None:
    """Merge a micro-batch's silver rows into the stored best entry per region and day."""
    spark = batch.sparkSession
    best = cut_lineage(gold.daily_most_liked(batch))
    keys = ["region_code", "ingestion_date"]
    # A batch touches a few dates (today's runs and late files); read only their folders.
    dates = [r[0] for r in best.select("ingestion_date").distinct().collect()]
    stored = upserts.current(spark, out_root, schemas.DAILY_MOST_LIKED_VIDEO, keys, before_batch=batch_id,
                             where=F.col("ingestion_date").isin(dates))
    touched = stored.join(best.select(*keys), keys, "left_semi")
    merged = gold.daily_most_liked(best.unionByName(touched))
    upserts.write_batch(merged, out_root, batch_id, by=("ingestion_date",))


def start_most_liked(items: DataFrame, docs: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Each region and day's most-liked entry kept current as items stream in."""
    rows = silver_stream(items, docs).select(*gold.MOST_LIKED_COLUMNS)
    return (rows.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: merge_most_liked(df, out_root, batch_id)).start())


def daily_totals_table(spark: SparkSession, out_root: str) -> DataFrame:
    parts = read_table(spark, out_root, upserts.log_schema(schemas.DAILY_CATEGORY_PERFORMANCE), missing_ok=True)
    sums = [c for c in schemas.DAILY_CATEGORY_PERFORMANCE.fieldNames() if c not in DAILY_KEYS]
    return (parts.groupBy(*DAILY_KEYS).agg(*[F.sum(c).alias(c) for c in sums])
            .select(*schemas.DAILY_CATEGORY_PERFORMANCE.fieldNames()))


def channel_totals_table(spark: SparkSession, out_root: str) -> DataFrame:
    return upserts.current(spark, out_root, schemas.CHANNEL_PERFORMANCE, ["channel_title"])


def most_liked_table(spark: SparkSession, out_root: str) -> DataFrame:
    return upserts.current(spark, out_root, schemas.DAILY_MOST_LIKED_VIDEO, ["region_code", "ingestion_date"])
