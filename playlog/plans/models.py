"""Model jobs: skip prediction, artist recommendations and listener taste clusters."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.sizing import spread
from playlog.operators import models
from playlog.operators.cleaning import curate
from playlog.plans.common import history, plays_with_account
from playlog.sources.tables import work_dir


def skip_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on plays before 2024, test on 2024 plays; report set sizes and test ROC AUC.

    Only plays whose export recorded ``skipped`` are used. The trained model is saved.
    """
    raw = history(spark, data_dir).where(F.col("skipped").isNotNull())
    p = curate(raw, extra=["conn_country", "offline"]).where(F.col("date").isNotNull())
    base = work_dir(spark, "skip-model")
    staged = posixpath.join(base, "plays")
    # Training passes over these rows many times; spread them so every core takes part.
    spread(p).write.mode("overwrite").parquet(staged)
    p = spark.read.parquet(staged)
    train = p.where(F.col("date") < F.lit("2024-01-01").cast("date"))
    test = p.where(F.col("year") == 2024)
    model = models.train_skip_model(train)
    model.write().overwrite().save(posixpath.join(base, "model"))
    auc = models.skip_auc(model, test)
    sizes = p.agg(
        F.count_if(F.col("date") < F.lit("2024-01-01").cast("date")).alias("train_rows"),
        F.count_if(F.col("year") == 2024).alias("test_rows"),
    )
    return sizes.select("train_rows", "test_rows", F.lit(float(auc)).alias("auc"))


def artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten artists per listener that they have not played, from all listeners' play counts."""
    return models.recommend_artists(plays_with_account(spark, data_dir), k=10)


def listener_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners grouped by the weekday-hour shape of their listening."""
    return models.taste_clusters(plays_with_account(spark, data_dir), k=4)
