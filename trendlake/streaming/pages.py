"""Streaming ingest of stored API pages: a run's items are emitted once its list is final.

State lives in tables, one folder per micro-batch, each replaced if that batch is
replayed after a failure, so a restart neither loses nor repeats a run:

* ``open/<batch>``: the pages of runs still open after the batch. Each batch reads only
  the previous batch's open pages plus its own, so its cost follows the runs in flight,
  not the length of the history.
* ``items/batch_id=<batch>`` and ``runs/batch_id=<batch>``: the items and ids of the runs
  the batch emitted, the ids kept to ignore stored copies of pages that arrive late.

A run is final when collection stopped at a terminal page (no next token, an empty
token, a failed status or a bad body). A run that waits for a page stays open, however
long, until the page comes or ``flush_open_runs`` ends the input. Final runs are also
landed as bronze snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendlake import schemas
from trendlake.operators import pages as page_ops
from trendlake.plans.bronze import write_snapshot_lines
from trendlake.session import cut_lineage
from trendlake.sources.tables import read_table
from trendlake.streaming import upserts

EMITTED = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("item_no", T.IntegerType()), T.StructField("video_id", T.StringType()),
    T.StructField("item_json", T.StringType()),
])
RUNS = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("last_fetched_at", T.TimestampType())])


def pages_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored API pages landing as Parquet files, read in arrival order."""
    reader = spark.readStream.schema(schemas.API_PAGES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _open_path(root: str, batch_id: int) -> str:
    return f"{root}/open/{batch_id:012d}"


def _open_pages(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    if batch_id < 0:
        return spark.createDataFrame([], schemas.API_PAGES)
    return read_table(spark, _open_path(root, batch_id), schemas.API_PAGES, missing_ok=True)


def advance(spark: SparkSession, root: str, batch_id: int, new_pages: DataFrame, flush: bool = False) -> None:
    """Fold a batch's pages into the open runs, emit the runs that became final, keep the rest.

    Pages of runs that an earlier batch emitted are copies, whenever they arrive.
    """
    candidates = _open_pages(spark, root, batch_id - 1).unionByName(new_pages.select(*schemas.API_PAGES.fieldNames()))
    emitted = read_table(spark, f"{root}/runs", upserts.log_schema(RUNS), missing_ok=True)
    earlier = emitted.where(F.col("batch_id") < batch_id)
    # Materialised before any write, since the writes below replace folders it reads.
    pages = cut_lineage(candidates.join(earlier.select("run_id"), "run_id", "left_anti")
                        .dropDuplicates(["run_id", "page_no"]))
    status = (page_ops.truncated_runs_report(pages)
              .join(pages.groupBy("run_id").agg(F.max("fetched_at").alias("_last")), "run_id"))
    final = status.where((F.col("stop_reason") != "missing_page") | F.lit(flush))
    final_ids = final.select("run_id")
    final_pages = pages.join(final_ids, "run_id", "left_semi")
    upserts.write_batch(page_ops.page_items(final_pages).select(*EMITTED.fieldNames()), f"{root}/items", batch_id)
    upserts.write_batch(final.select("run_id", F.col("_last").alias("last_fetched_at")), f"{root}/runs", batch_id)
    write_snapshot_lines(page_ops.run_items(final_pages), f"{root}/landed", order_by=["item_no"])
    pages.join(final_ids, "run_id", "left_anti").write.mode("overwrite").parquet(_open_path(root, batch_id))


def start_pages_ingest(pages: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Land each finished run of the page stream under its region, UTC date and time."""
    return (pages.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: advance(df.sparkSession, root, batch_id, df)).start())


def flush_open_runs(spark: SparkSession, root: str, last_batch_id: int) -> None:
    """At the end of a finite input, emit the runs still waiting for a page that never came."""
    advance(spark, root, last_batch_id + 1, spark.createDataFrame([], schemas.API_PAGES), flush=True)


def emitted_items(spark: SparkSession, root: str) -> DataFrame:
    """Every item emitted so far, once per run and position."""
    return read_table(spark, f"{root}/items", upserts.log_schema(EMITTED), missing_ok=True).drop("batch_id")
