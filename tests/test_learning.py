"""Held-out checks of the learned estimates against simple baselines."""

import datetime as dt

from pyspark.sql import functions as F

from trendlake.operators import learning
from trendlake.plans import learning as jobs
from trendlake.plans.feed import silver

# Made-up videos for the test: each category has its own words, mixed with shared
# filler; some rows have no tags, an empty title or no description.
WORDS = {"10": ["song", "album", "concert", "melody"], "20": ["game", "level", "boss", "speedrun"],
         "17": ["match", "goal", "league", "coach"], "24": ["premiere", "celebrity", "gala", "trailer"]}
FILLER = ["today", "new", "best", "live", "official", "video"]


def _made_up_rows(n_per_category=60):
    rows = []
    for cat, words in WORDS.items():
        for i in range(n_per_category):
            w = words[i % len(words)]
            w2 = words[(i * 7 + 1) % len(words)]
            title = "" if i % 17 == 0 else f"{FILLER[i % len(FILLER)]} {w} {FILLER[(i + 2) % len(FILLER)]}"
            tags = None if i % 5 == 0 else [w2, FILLER[i % len(FILLER)]]
            desc = None if i % 3 == 0 else f"{w2} {w} and more"
            rows.append((f"{cat}-{i}", title, tags, desc, cat, "name"))
    return rows


def test_classifier_beats_majority_on_held_out_made_up_videos(spark):
    df = spark.createDataFrame(_made_up_rows(), "video_id string, video_title string, tags array<string>, "
                                                "description string, category_id string, category_name string")
    train, test = learning.split_by_video(learning.labelled_videos(df))
    model = learning.fit_category_model(train)
    acc = learning.accuracy(model, test)
    counts = test.groupBy("label_id").count().collect()
    majority = max(r["count"] for r in counts) / sum(r["count"] for r in counts)
    assert acc > majority + 0.3, (acc, majority)


def test_classifier_job_scores_every_uncategorised_row(spark, small_dir):
    out = jobs.category_from_text_classifier(spark, small_dir)
    rows = silver(spark, small_dir, extra=())
    assert out.count() == rows.where(F.col("category_name").isNull()).count()
    assert out.where(F.col("predicted_category_id").isNull()).count() == 0


def test_forecast_beats_no_change_on_later_days(spark, mid_dir):
    feats = jobs.forecast_training(spark, mid_dir).where(F.col("target").isNotNull())
    dates = sorted(r[0] for r in feats.select("ingestion_date").distinct().collect())
    cut = dates[int(len(dates) * 0.8)]
    # Fitted on what was known at the cut: no later target may help.
    known = feats.where(F.expr("date_add(ingestion_date, horizon)") < cut)
    weights = learning.forecast_weights(known).orderBy(F.desc("ingestion_date")).first()["weights"]
    later = feats.where(F.col("ingestion_date") >= cut)
    fixed = later.select("ingestion_date").distinct().withColumn("weights", F.array(*[F.lit(w) for w in weights]))
    scored = learning.forecast(later, fixed)
    err = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("target"))).alias("m"),
                     F.avg(F.abs(F.col("log_views") - F.col("target"))).alias("naive")).collect()[0]
    assert err["m"] <= err["naive"], err


def test_forecast_covers_every_daily_row(spark, small_dir):
    out = jobs.next_day_views_forecast(spark, small_dir)
    assert out.where(F.col("forecast_views").isNull()).count() == 0
    assert out.select("ingestion_date").agg(F.max("ingestion_date")).collect()[0][0] <= dt.date(2025, 12, 31)


def test_forecasts_do_not_know_later_days(spark):
    # Made-up views: growth turns on the last day, which must not change earlier forecasts.
    def forecasts(last):
        rows = [("PL", f"v{i}", dt.date(2025, 6, d), v * (i + 1)) for i in range(20)
                for d, v in ((1, 100), (2, 200), (3, 400), (4, last))]
        feats = learning.forecast_features(spark.createDataFrame(
            rows, "region_code string, video_id string, ingestion_date date, view_count long"))
        out = learning.forecast(feats, learning.forecast_weights(feats), horizon=1)
        return {(r.video_id, r.ingestion_date.day): r.forecast_views for r in out.collect()}

    up, down = forecasts(800), forecasts(1)
    assert all(up[k] == down[k] for k in up if k[1] < 4)
    assert all(up[f"v{i}", 1] == 100 * (i + 1) for i in range(20))
    assert sum(up[f"v{i}", 3] > 400 * (i + 1) for i in range(20)) == 20


def test_forecast_of_an_empty_feed(spark):
    feats = learning.forecast_features(spark.createDataFrame(
        [], "region_code string, video_id string, ingestion_date date, view_count long"))
    assert learning.forecast(feats, learning.forecast_weights(feats), horizon=1).count() == 0
