"""Writers for silver and gold tables: idempotent partition replacement and whole-table overwrite.

Tables are Parquet folders partitioned by date. Replacement behaves like a
transactional ``replaceWhere``: exactly the named dates change, rows outside them are
refused before anything is written, and a named date without rows is emptied. Plain
Parquet gives readers no isolation while a write runs; pass ``fmt`` to use a
transactional format where one is installed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class OutOfRangeRows(ValueError):
    """Rows fall outside the dates a partition replacement was asked to touch."""


def _as_dates(dates: Iterable) -> list[dt.date]:
    out = []
    for d in dates:
        out.append(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))
    return sorted(set(out))


def replace_partitions(df: DataFrame, path: str, dates: Iterable | None = None, in_place: bool = False,
                       partition_col: str = "ingestion_date", fmt: str = "parquet") -> list[dt.date]:
    """Replace the partitions of ``dates`` in the table at ``path`` with the rows of ``df``.

    Other partitions are left alone; ``dates=None`` replaces exactly the dates present.
    The write is one pass: a row outside ``dates`` fails it before anything commits,
    and the dates that received rows are observed while writing, so a named date that
    got none is emptied afterwards. Returns the dates that received rows.

    Rows are dealt out by date before they are written. Set ``in_place`` for rows that come
    straight from a table partitioned by the same dates: they are together already, and
    each task writes those it has read.
    """
    wanted = None if dates is None else _as_dates(dates)
    spark = df.sparkSession
    col = F.col(partition_col)
    guarded = df
    if wanted is not None:
        guarded = df.withColumn(partition_col, F.when(col.isin(wanted), col).otherwise(
            F.raise_error(F.concat(F.lit(_OUT_OF_RANGE), F.coalesce(col.cast("string"), F.lit("NULL"))))))
    seen = Observation(f"partitions-{uuid.uuid4().hex}")
    # A set of dates, which a retried task cannot inflate.
    observed = guarded.observe(seen, F.collect_set(col).alias("dates"))
    try:
        ((observed if in_place else observed.hint("rebalance", partition_col))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col)
         .format(fmt)
         .save(path))
    except Exception as err:
        if _OUT_OF_RANGE in str(err):
            raise OutOfRangeRows(f"rows outside {partition_col} {[str(d) for d in wanted[:5]]}") from err
        raise
    present = sorted(_observed(seen, df, "dates"))
    if wanted is not None:
        empty = spark.createDataFrame([], df.drop(partition_col).schema)
        for d in wanted:
            if d not in present:
                empty.write.mode("overwrite").format(fmt).save(f"{path}/{partition_col}={d.isoformat()}")
    return present


def _observed(seen: Observation, df: DataFrame, name: str) -> list:
    """A set observed while ``df`` was written."""
    try:
        return seen.get.get(name) or []
    except Py4JJavaError:
        # A plan that turns out empty is optimised away, and its observation with it.
        if df.isEmpty():
            return []
        raise


def replace_region_days(df: DataFrame, path: str, days: Iterable[tuple[str, dt.date]]) -> None:
    """Replace the named (region_code, ingestion_date) pairs in a Parquet table partitioned by both.

    ``df`` must hold rows of these pairs only. A named pair without rows is emptied; others stay.
    """
    keys = ["region_code", "ingestion_date"]
    seen = Observation(f"partitions-{uuid.uuid4().hex}")
    (df.observe(seen, F.collect_set(F.concat_ws("/", *keys)).alias("days")).hint("rebalance", *keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))
    present = set(_observed(seen, df, "days"))
    gone = [(region, date) for region, date in days if f"{region}/{date}" not in present]
    if not gone:
        return
    spark = df.sparkSession
    stored = spark.read.schema(df.schema).parquet(path).where(F.col(keys[0]).isin([r for r, _ in gone]) & F.col(keys[1]).isin([d for _, d in gone]))
    held = {(row[0], row[1]) for row in stored.select(*keys).distinct().collect()}
    empty = spark.createDataFrame([], df.drop(*keys).schema)
    for region, date in gone:
        if (region, date) in held:
            empty.write.mode("overwrite").parquet(f"{path}/region_code={_folder_name(region)}/ingestion_date={date}")


def _folder_name(value: str) -> str:
    """A partition value as Spark writes it into a folder name."""
    return "".join(f"%{ord(c):02X}" if c < " " or c in "\"#%'*/:=?\\\x7f{[]^" else c for c in value)


def part_of(key: str, parts: int) -> Column:
    """The part, from 0 to ``parts`` - 1, that holds a key's rows in a table split by key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def replace_parts(df: DataFrame, path: str, parts: Iterable[int]) -> None:
    """Replace the named parts of a Parquet table split by the column ``part``.

    ``df`` must hold rows of these parts only. A named part without rows is emptied; others stay.
    ``df`` may read the table itself: files are exchanged when all rows are written.
    """
    seen = Observation(f"parts-{uuid.uuid4().hex}")
    (df.observe(seen, F.collect_set("part").alias("parts")).hint("rebalance", "part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))
    gone = set(parts) - set(_observed(seen, df, "parts"))
    if gone:
        empty = df.sparkSession.createDataFrame([], df.drop("part").schema)
        for part in sorted(gone):
            empty.write.mode("overwrite").parquet(f"{path}/part={part}")


_OUT_OF_RANGE = "row outside the requested partitions: "


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").format(fmt).save(path)
