"""Readers of bronze storage: snapshot files, category documents and the folder listing.

Two snapshot layouts are read, both with a declared item schema so absent fields are
NULL and no inference pass runs:

* ``arrays``: one JSON array of items per run at ``REGION/yyyy-MM-dd/trending_videos_HHMMSS.json``.
  Such a file cannot be split, and a truncated one fails the read (``FAILFAST``) instead
  of turning into an all-NULL row.
* ``lines``: JSON Lines under ``region_code=../ingestion_date=../snapshot_time=..``, as
  written by the relayout and landing jobs; files split across tasks and the date
  folders prune.

Both return rows in the shape of the bronze item table: ``source_file`` relative to the
root, ``landed_at`` from the file's modification time, and the item's fields.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake import schemas


def _dates(dates: Iterable | None) -> list[str] | None:
    if dates is None:
        return None
    return sorted({(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))).isoformat() for d in dates})


def _relative(root: str) -> F.Column:
    """The scanned file's path relative to ``root``."""
    full = F.col("_metadata.file_path")
    tail = root.rstrip("/").split("://")[-1]
    return F.regexp_extract(full, "^.*?" + _quote(tail) + "/(.*)$", 1)


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def read_snapshot_arrays(spark: SparkSession, root: str, dates: Iterable | None = None) -> DataFrame:
    """Items of array-per-file snapshots, optionally only of the given ingestion dates."""
    wanted = _dates(dates)
    folders = ["*"] if wanted is None else wanted
    paths = [f"{root.rstrip('/')}/*/{d}/trending_videos_*.json" for d in folders]
    raw = (spark.read.schema(schemas.ITEM).option("multiLine", True).option("mode", "FAILFAST")
           .json(paths))
    return raw.select(_relative(root).alias("source_file"),
                      F.col("_metadata.file_modification_time").alias("landed_at"),
                      *schemas.ITEM.fieldNames())


LINES_PARTITIONS = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("snapshot_time", T.StringType()),
])


def read_snapshot_lines(spark: SparkSession, root: str, dates: Iterable | None = None) -> DataFrame:
    """Items of JSON Lines snapshots; the date filter prunes partition folders."""
    schema = T.StructType(schemas.ITEM.fields + LINES_PARTITIONS.fields)
    raw = spark.read.schema(schema).option("mode", "FAILFAST").json(root)
    wanted = _dates(dates)
    if wanted is not None:
        raw = raw.where(F.col("ingestion_date").isin([dt.date.fromisoformat(d) for d in wanted]))
    source = F.concat_ws("/", "region_code", F.col("ingestion_date").cast("string"),
                         F.concat(F.lit("trending_videos_"), F.col("snapshot_time"), F.lit(".json")))
    return raw.select(source.alias("source_file"),
                      F.col("_metadata.file_modification_time").alias("landed_at"),
                      *schemas.ITEM.fieldNames())


def read_category_documents(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Category documents, one JSON object file per region, as the category_docs table."""
    doc = T.StructType([f for f in schemas.CATEGORY_DOCS.fields if f.name != "region_code"])
    frames = [spark.read.schema(doc).option("multiLine", True).option("mode", "FAILFAST").json(path)
              .select(F.lit(region).alias("region_code"), *doc.fieldNames())
              for region, path in sorted(paths.items())]
    if not frames:
        return spark.createDataFrame([], schemas.CATEGORY_DOCS)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_category_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``REGION.json`` category document in a folder, as the category_docs table."""
    doc = T.StructType([f for f in schemas.CATEGORY_DOCS.fields if f.name != "region_code"])
    raw = (spark.read.schema(doc).option("multiLine", True).option("mode", "FAILFAST")
           .json(f"{folder.rstrip('/')}/*.json"))
    region = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.json$", 1)
    return raw.select(region.alias("region_code"), *doc.fieldNames())


def list_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Every file under the bronze root as (path, size_bytes, modified_at), like the listing table.

    Only file metadata is read: the binary file source skips the content column when
    it is not selected.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select(_relative(root).alias("path"), F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("modified_at")))
    return files
