"""Scans of the feed's input tables and of the engine's own silver and gold tables.

Every scan uses a declared schema: no inference pass, absent fields read as NULL, and
Catalyst prunes nested columns and pushes filters down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from trendlake import schemas


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the feed's input tables, stored as ``<data_dir>/<name>.parquet``."""
    schema = schemas.INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trending_items")


def category_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "category_docs")


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_pages")


def daily_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "daily_items")


def page_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "page_arrivals")


def bronze_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_listing")


def dashboard_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "dashboard_selections")


def read_table(spark: SparkSession, path: str, schema: T.StructType, missing_ok: bool = False,
               fmt: str = "parquet") -> DataFrame:
    """A silver or gold table in declared column order.

    With ``missing_ok`` a table that does not exist yet reads as a typed empty frame;
    every other error propagates.
    """
    try:
        df = spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if missing_ok and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*schema.fieldNames())
