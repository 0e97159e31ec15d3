"""Corpus jobs over a folder of tables: each reads its table whole and returns its full result."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import (decontamination, language, mixing, near_dedup, passages, pseudonyms, quality, sharding,
                           token_alignment, toxicity, url_filter, vector_codes, vector_dedup)
from trendlake.llm.sampling import remainder

#: Only for the sample job: a real run passes a secret of its own to ``pseudonymised``.
SAMPLE_KEY = "sample key"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by weights 1, 2, 3 in turn."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix = mixing.mixed(docs, mixing.cycling_weights(docs))
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                      (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source", "mix.copies")


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymised(_table(spark, data_dir, "documents").select("doc_id", "text"), SAMPLE_KEY)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with up to a fifth of its words edited."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 5) == 0
    found = language.identified(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus, and the ranges removed."""
    return passages.without_repeats(_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from two thirds of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 3) == 1
    model = toxicity.train(docs.where(~held_out), _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.scored(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                               (F.col("toxicity") >= toxicity.TOXIC).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards of near-equal bytes, equal texts together."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    placed = sharding.sharded(docs.withColumn("text_crc32", F.crc32(F.col("text").cast("binary"))))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url accepted or rejected, by rule or by language model."""
    return url_filter.judged(_table(spark, data_dir, "pages"))


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common the linked pairs are.

    ``tokenizers`` is the folder with both vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = _table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return token_alignment.summary(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 0
    model = quality.train(docs.where(~held_out), _table(spark, data_dir, "labels").where(~held_out))
    return quality.scored(docs, model).select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                                              (F.col("quality") >= quality.GOOD).cast("int").alias("predicted"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four bytes, with its error, its label's total error and a digest of the codebooks."""
    codes, books = vector_codes.compressed(_table(spark, data_dir, "embeddings"), keep=("label",))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # A label may hold a third of all rows: its rows meet its total under several keys.
    salts = 32
    totals = (codes.groupBy("label").agg(F.sum("error").alias("label_error"))
              .select(F.col("label").alias("of"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    salted = codes.withColumn("row_salt", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int"))
    return (salted.join(totals, F.col("label").eqNullSafe(F.col("of")) & (F.col("row_salt") == F.col("salt")))
            .select("vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
                    "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
