"""From crawled documents to training shards, in five stages.

Every stage takes all documents that the one before it kept. ``run`` writes each stage's
result to the cluster's shared folder and reads it back, so a failure repeats one stage.
All stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlake.llm import decontamination, mixing, near_dedup, sharding, toxicity
from trendlake.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, learned from the labels, does not reject."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document."""
    groups = near_dedup.near_duplicates(docs)
    others = docs.join(groups.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti")
    row = F.row_number().over(W.partitionBy("doc_id", "__text").orderBy("__text"))
    return (others.withColumn("__text", F.xxhash64("text")).withColumn("__row", row).where("__row = 1")
            .select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    found = decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target, some documents several times and some not at all."""
    return mixing.repeated(mixing.mixed(docs, mixing.cycling_weights(docs)))


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's size, shard and slot."""
    return sharding.sharded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
