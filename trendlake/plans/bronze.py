"""Bronze landing jobs: fetch runs landed as snapshots, and snapshots rewritten as JSON Lines.

Both write one folder per region, date and snapshot time (``region_code=../
ingestion_date=../snapshot_time=..``), and rewriting a snapshot replaces only that
snapshot. JSON Lines files split across tasks, which a single JSON array per file never does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from trendlake.functions.parsing import is_snapshot_path, path_date, path_region, path_snapshot_time
from trendlake.operators import pages as page_ops
from trendlake.plans.lake import fresh_lake
from trendlake.plans.pages import PAGES_SQL
from trendlake.session import cut_lineage
from trendlake.sources import tables

DAY_KEYS = ["region_code", "ingestion_date"]
SNAPSHOT_KEYS = [*DAY_KEYS, "snapshot_time"]
# Groups of days that adaptive execution puts together into tasks. With few, large groups
# it would split them, and each snapshot with them, into many small files.
DAY_GROUPS = 1000
LINES_SCHEMA = "value string, region_code string, ingestion_date date, snapshot_time string"


def item_json() -> F.Column:
    """The item as a JSON object: absent fields left out, non-ASCII text kept as is."""
    return F.to_json(F.struct("kind", "etag", "id", "snippet", "statistics", "contentDetails"))


def write_snapshot_lines(lines: DataFrame, root: str, order_by: list[str] | None = None) -> None:
    """Write (region_code, ingestion_date, snapshot_time, item_json) rows as JSON Lines folders.

    A region's snapshots of one day are written by one task, so each snapshot stays one
    file. With ``order_by`` they are sorted, so
    a file keeps the item order (a fetch run's list, which the API bounds in size).
    Without it the rows are rebalanced, so adaptive execution splits an oversized day
    across tasks.

    The first write has nothing to replace: whole days are put in place at its end, not one
    snapshot after the other, which would take longer than the writing. Later writes
    replace exactly the snapshots that they hold.
    """
    if order_by:
        out = lines.repartition(*DAY_KEYS).sortWithinPartitions(*SNAPSHOT_KEYS, *order_by)
    else:
        out = lines.hint("rebalance", DAY_GROUPS, *DAY_KEYS)
    writer = out.select(F.col("item_json").alias("value"), *SNAPSHOT_KEYS).write.partitionBy(*SNAPSHOT_KEYS)
    try:
        writer.mode("error").text(root)
    except AnalysisException as err:
        if err.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(root)


def read_snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    """JSON Lines snapshots back as (region_code, ingestion_date, snapshot_time, item_json)."""
    return (spark.read.schema(LINES_SCHEMA).text(root)
            .select(*SNAPSHOT_KEYS, F.col("value").alias("item_json")))


def relayout_rows(items: DataFrame) -> DataFrame:
    """Snapshot-file items with their region, date, snapshot time and item JSON."""
    return (items.where(is_snapshot_path("source_file"))
            .select(path_region("source_file").alias("region_code"),
                    path_date("source_file").alias("ingestion_date"),
                    path_snapshot_time("source_file").alias("snapshot_time"),
                    item_json().alias("item_json")))


def bronze_relayout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the array-per-file snapshots as JSON Lines partitioned by region, date and time."""
    lake = fresh_lake(spark, "bronze_relayout")
    write_snapshot_lines(relayout_rows(tables.trending_items(spark, data_dir)), lake.bronze_lines)
    return read_snapshot_lines(spark, lake.bronze_lines)


def land_runs(pages: DataFrame, root: str) -> DataFrame:
    """Land each run's kept items under its region, UTC date and time; empty runs write nothing.

    Returns the landed item rows. Write errors propagate.
    """
    items = cut_lineage(page_ops.run_items(pages))
    write_snapshot_lines(items, root, order_by=["item_no"])
    return items


def ingest_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored API pages to landed bronze snapshots, one per run with items."""
    lake = fresh_lake(spark, "ingest_trending_pages")
    return land_runs(tables.api_pages(spark, data_dir), lake.landed_runs)


INGEST_TRENDING_PAGES_SQL = PAGES_SQL + r""",
it AS (SELECT run_id, region_code, page_no,
         unnest(CAST(coalesce(json_extract(body, '$.items'), '[]') AS JSON[])) AS item,
         generate_subscripts(CAST(coalesce(json_extract(body, '$.items'), '[]') AS JSON[]), 1) AS pos
       FROM used WHERE used),
o AS (SELECT run_id, page_no, coalesce(sum(json_array_length(coalesce(json_extract(body, '$.items'), '[]')))
        OVER (PARTITION BY run_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offs
      FROM used WHERE used),
s AS (SELECT run_id, timezone('UTC', min(fetched_at)) AS started FROM api_pages GROUP BY run_id)
SELECT it.run_id, it.region_code, CAST(s.started AS DATE) AS ingestion_date,
  strftime(s.started, '%H%M%S') AS snapshot_time, CAST(o.offs + it.pos - 1 AS INTEGER) AS item_no,
  json_extract_string(it.item, '$.id') AS video_id, CAST(it.item AS VARCHAR) AS item_json
FROM it JOIN o USING (run_id, page_no) JOIN s USING (run_id)"""
