"""Learned estimates over silver: category ids for items that arrive without one, and
next-day view counts of trending videos.

Training runs as distributed aggregations and never gathers the examples on the driver:
Naive Bayes needs one pass over hashed term frequencies, and the forecast is a linear model
on log-scaled history features, fitted from sums per day.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 18
HOLDOUT_FRACTION = 0.2
SEED = 7


def _text(df: DataFrame) -> F.Column:
    """Title, tags and description as one text."""
    tags = F.coalesce(F.array_join("tags", " "), F.lit(""))
    return F.concat_ws(" ", F.coalesce("video_title", F.lit("")), tags, F.coalesce("description", F.lit("")))


def labelled_videos(silver: DataFrame) -> DataFrame:
    """One example per distinct video text whose category id matched its region's document."""
    return (silver.where(F.col("category_name").isNotNull() & F.col("video_id").isNotNull())
            .select("video_id", F.col("category_id").alias("label_id"), _text(silver).alias("text"))
            .distinct())


def split_by_video(examples: DataFrame, holdout: float = HOLDOUT_FRACTION) -> tuple[DataFrame, DataFrame]:
    """Train and held-out sets with every example of a video on the same side."""
    videos = examples.select("video_id").distinct()
    train_ids, test_ids = videos.randomSplit([1 - holdout, holdout], seed=SEED)
    return (examples.join(train_ids, "video_id", "left_semi"), examples.join(test_ids, "video_id", "left_semi"))


def category_pipeline() -> Pipeline:
    """Hashed TF-IDF of the text into multinomial Naive Bayes (one aggregation pass)."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\s\p{Punct}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])


@dataclass(frozen=True)
class CategoryModel:
    """The fitted text pipeline and the category ids its label indexes stand for."""
    labels: list[str]
    pipeline: PipelineModel


def fit_category_model(train: DataFrame) -> CategoryModel:
    indexer = StringIndexer(inputCol="label_id", outputCol="label", handleInvalid="skip").fit(train)
    return CategoryModel(list(indexer.labels), category_pipeline().fit(indexer.transform(train)))


def predict_categories(model: CategoryModel, rows: DataFrame) -> DataFrame:
    """Predicted category id and its probability for rows with a ``text`` column."""
    to_id = IndexToString(inputCol="prediction", outputCol="predicted_category_id", labels=model.labels)
    scored = to_id.transform(model.pipeline.transform(rows))
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def accuracy(model: CategoryModel, test: DataFrame) -> float:
    scored = predict_categories(model, test)
    row = scored.agg(F.avg((F.col("predicted_category_id") == F.col("label_id")).cast("double"))).collect()[0]
    return float(row[0] or 0.0)


def uncategorised(silver: DataFrame) -> DataFrame:
    """Silver rows whose category id found no name: missing, padded or unknown ids."""
    return (silver.where(F.col("category_name").isNull())
            .select("region_code", "ingestion_date", "video_id", "category_id", _text(silver).alias("text")))


def forecast_features(latest: DataFrame) -> DataFrame:
    """History features of each region, video and day from deduplicated daily rows.

    ``target`` is the log view count at the video's next date in the region, ``horizon``
    days later; few videos trend on consecutive days, so the model learns from every gap
    and is asked for a horizon of one day.
    """
    w = Window.partitionBy("region_code", "video_id").orderBy("ingestion_date")
    logv = F.log1p(F.greatest(F.col("view_count"), F.lit(0)).cast("double"))
    f = (latest.where(F.col("view_count").isNotNull())
         .select("region_code", "video_id", "ingestion_date", "view_count")
         .withColumn("log_views", logv)
         .withColumn("prev_log", F.lag("log_views").over(w))
         .withColumn("prev_gap", F.datediff("ingestion_date", F.lag("ingestion_date").over(w)))
         .withColumn("days_seen", F.row_number().over(w).cast("double"))
         .withColumn("horizon", F.datediff(F.lead("ingestion_date").over(w), "ingestion_date"))
         .withColumn("target", F.lead("log_views").over(w))
         .withColumn("next_day_views", F.when(F.col("horizon") == 1, F.lead("view_count").over(w))))
    growth = F.when(F.col("prev_log").isNotNull(), (F.col("log_views") - F.col("prev_log")) / F.col("prev_gap"))
    return (f.withColumn("growth", F.coalesce(growth, F.lit(0.0)))
            .withColumn("has_prev", F.col("prev_log").isNotNull().cast("double"))
            .drop("prev_log", "prev_gap"))


#: Pull towards "views stay as they are", in examples.
FORECAST_PRIOR = 10.0


def _inputs(horizon: F.Column) -> list[F.Column]:
    return [F.lit(1.0), F.col("log_views"), F.col("growth"), F.col("has_prev"), F.log("days_seen"),
            F.log1p(horizon.cast("double"))]


def forecast_weights(features: DataFrame) -> DataFrame:
    """(ingestion_date, weights): for each date, a linear model of the change in log views.

    A date's model is fitted by least squares on the targets observed up to that date, so
    no forecast knows its own future. The examples are summed per day on the cluster; the
    driver adds up and solves one small system for each date.
    """
    x = _inputs(F.col("horizon"))
    n = len(x)
    change = F.col("target") - F.col("log_views")
    sums = [F.coalesce(F.sum(a * b), F.lit(0.0)) for a in x for b in [*x, change]]
    observed = F.date_add("ingestion_date", F.col("horizon").cast("int"))
    days = {r[0]: np.array(r[1]).reshape(n, n + 1) for r in
            features.where(F.col("target").isNotNull()).groupBy(observed.alias("day")).agg(F.array(*sums)).collect()}
    dates = {r[0] for r in features.select("ingestion_date").distinct().collect()}
    total, rows = np.zeros((n, n + 1)), []
    for day in sorted(dates | set(days)):
        total = total + days.get(day, 0)
        weights = np.linalg.solve(total[:, :n] + FORECAST_PRIOR * np.eye(n), total[:, n])
        rows.append((day, [float(w) for w in weights]))
    return features.sparkSession.createDataFrame(rows, "ingestion_date date, weights array<double>")


def forecast(features: DataFrame, weights: DataFrame, horizon: int | None = None) -> DataFrame:
    """Add the forecast log views and views; with ``horizon`` every row is asked for that many days ahead."""
    x = _inputs(F.col("horizon") if horizon is None else F.lit(horizon))
    change = sum((F.col("weights")[i] * value for i, value in enumerate(x)), F.lit(0.0))
    return (features.join(F.broadcast(weights), "ingestion_date")
            .withColumn("prediction", F.col("log_views") + change).drop("weights")
            .withColumn("forecast_views", F.round(F.expm1(F.greatest("prediction", F.lit(0.0)))).cast("long")))
