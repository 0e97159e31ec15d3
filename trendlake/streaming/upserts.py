"""An append-only upsert log: the sink of streaming aggregates and merges.

Each micro-batch writes the new values of the keys it changed into its own folder
``batch_id=N``, replacing that folder if the batch is replayed after a failure, so a
restart never loses or double counts. The current table is, per key, the row of the
greatest batch id.

Every few batches the current table is also written whole as a snapshot (``compact``);
readers then scan only the newest snapshot and the batches after it, so reading cost
stays bounded however long the stream runs. A snapshot is a pure function of the
earlier batches, so replaying it writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.sources.tables import read_table


def write_batch(df: DataFrame, root: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's changed rows; a replay of the same batch replaces them.

    ``by`` names leading partition columns (such as the date), so readers of a few
    keys' current rows prune the log to their folders.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by, "batch_id").parquet(root))


def log_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


# Batches between snapshots of the current table.
COMPACT_EVERY = 20


def snapshot_root(root: str) -> str:
    return root.rstrip("/") + "_snapshots"


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType,
                    before_batch: int | None = None) -> int | None:
    """Batch id of the newest snapshot (before ``before_batch``), or None."""
    snaps = read_table(spark, snapshot_root(root), log_schema(schema), missing_ok=True).select("batch_id")
    if before_batch is not None:
        snaps = snaps.where(F.col("batch_id") < before_batch)
    return snaps.agg(F.max("batch_id")).collect()[0][0]


def current(spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
            before_batch: int | None = None, where: Column | None = None) -> DataFrame:
    """Per key, the row written by the greatest batch (optionally only batches before one).

    ``where`` restricts the log first, on partition columns to prune folders.
    """
    log = read_table(spark, root, log_schema(schema), missing_ok=True)
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    base = latest_snapshot(spark, root, schema, before_batch)
    if base is not None:
        snap = read_table(spark, snapshot_root(root), log_schema(schema)).where(F.col("batch_id") == base)
        log = log.where(F.col("batch_id") > base).unionByName(snap)
    if where is not None:
        log = log.where(where)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*schema.fieldNames()))


def compact(spark: SparkSession, root: str, schema: T.StructType, keys: list[str], batch_id: int) -> None:
    """Write the current table as of ``batch_id`` as a snapshot."""
    table = current(spark, root, schema, keys, before_batch=batch_id + 1)
    (table.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(snapshot_root(root)))


def upsert_batch(df: DataFrame, root: str, batch_id: int, schema: T.StructType, keys: list[str],
                 by: tuple[str, ...] = (), compact_every: int = COMPACT_EVERY) -> None:
    """Write a batch's changed rows and, every ``compact_every`` batches, a snapshot."""
    write_batch(df, root, batch_id, by)
    if compact_every and batch_id % compact_every == compact_every - 1:
        compact(df.sparkSession, root, schema, keys, batch_id)
