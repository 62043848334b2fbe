"""Learned models over plays, built with Spark ML: skip prediction, recommendations, taste clusters.

Training and scoring run on executors; only model parameters and single
quality numbers reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.sizing import broadcast_if_small, spread
from playlog.sources.tables import checkpoint_root

# Listener-artist counts that one block of the factorization holds.
RATINGS_PER_BLOCK = 2_000_000

# Plays that a task of the skip model holds as vectors.
PLAYS_PER_TASK = 500_000

# Categorical and numeric inputs of the skip model; ``skipped`` itself is never a feature.
SKIP_CATEGORIES = ["reason_end", "reason_start", "platform", "conn_country"]
SKIP_NUMBERS = ["log_ms", "shuffle_f", "offline_f", "hour_f", "day_num_f"]


def skip_features(p: DataFrame) -> DataFrame:
    """Plays with model inputs and the 0/1 ``label`` from ``skipped``."""
    return p.withColumns(
        {
            "log_ms": F.log1p(F.greatest(F.coalesce(F.col("ms_played"), F.lit(0)), F.lit(0)).cast("double")),
            "shuffle_f": F.coalesce(F.col("shuffle").cast("double"), F.lit(0.0)),
            "offline_f": F.coalesce(F.col("offline").cast("double"), F.lit(0.0)),
            "hour_f": F.coalesce(F.col("hour").cast("double"), F.lit(0.0)),
            "day_num_f": F.coalesce(F.col("day_num").cast("double"), F.lit(0.0)),
            "label": F.col("skipped").cast("double"),
            **{c: F.coalesce(F.col(c), F.lit("(none)")) for c in SKIP_CATEGORIES},
        }
    )


def skip_inputs(p: DataFrame) -> DataFrame:
    """Model inputs and ``label`` only; more plays make more partitions, not larger ones."""
    return spread(skip_features(p).select(*SKIP_CATEGORIES, *SKIP_NUMBERS, "label"), p.count() // PLAYS_PER_TASK + 1)


def skip_pipeline() -> Pipeline:
    indexed = [f"{c}_i" for c in SKIP_CATEGORIES]
    encoded = [f"{c}_v" for c in SKIP_CATEGORIES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=SKIP_CATEGORIES, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + SKIP_NUMBERS, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.001),
        ]
    )


def train_skip_model(train: DataFrame) -> PipelineModel:
    return skip_pipeline().fit(skip_inputs(train))


def skip_auc(model: PipelineModel, test: DataFrame) -> float:
    scored = model.transform(skip_inputs(test))
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)


def dense_ids(df: DataFrame, column: str, id_column: str, buckets: int = 1024) -> DataFrame:
    """Distinct values of ``column`` numbered 0..n-1 without gathering them in one place.

    Values are hashed into ``buckets``; each bucket numbers its own values and
    adds the number of values in earlier buckets (a table of ``buckets`` rows).
    """
    values = df.select(column).distinct().withColumn("_bucket", F.pmod(F.xxhash64(column), F.lit(buckets)))
    sizes = values.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_bucket", "_offset")
    within = Window.partitionBy("_bucket").orderBy(column)
    return (
        values.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_column, (F.col("_offset") + F.row_number().over(within) - 1).cast("int"))
        .select(column, id_column)
    )


def _top(df: DataFrame, by: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows per value of ``by``, numbered in ``rank``."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def candidate_artists(ratings: DataFrame, favourites: int = 20, neighbours: int = 50, popular: int = 200) -> DataFrame:
    """``(user, item)``: artists worth scoring for each listener, none of them played by that listener.

    These are, for each of a listener's ``favourites`` most played artists,
    the ``neighbours`` that are most often favourites of the same people, and
    the ``popular`` artists with the most listeners. So the work grows with
    the number of listeners, not with listeners times artists.
    """
    liked = _top(ratings, "user", [F.desc("plays"), "item"], favourites).select("user", "item").checkpoint()
    pairs = liked.join(liked.select("user", F.col("item").alias("near")), "user").where("item <> near")
    shared = pairs.groupBy("item", "near").agg(F.count(F.lit(1)).alias("n"))
    near = _top(shared, "item", [F.desc("n"), "near"], neighbours).select("item", "near").checkpoint()
    close = liked.join(broadcast_if_small(near), "item").select("user", F.col("near").alias("item"))
    listeners = ratings.groupBy("item").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "item").limit(popular)
    known = F.array(*[F.lit(r["item"]) for r in listeners.collect()]).cast("array<int>")
    common = ratings.select("user").distinct().select("user", F.explode(known).alias("item"))
    return close.union(common).distinct().join(ratings, ["user", "item"], "left_anti")


def recommend_artists(p: DataFrame, k: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """``(account_id, rank, artist_name, score)``: per listener up to ``k`` artists not yet played.

    Candidates are scored by implicit-feedback ALS on play counts.
    """
    checkpoint_root(p.sparkSession)
    counts = p.groupBy("account_id", "artist_name").agg(F.count(F.lit(1)).alias("plays"))
    users = dense_ids(counts, "account_id", "user")
    items = dense_ids(counts, "artist_name", "item")
    ratings = counts.join(users, "account_id").join(items, "artist_name").select(
        "user", "item", F.col("plays").cast("float").alias("plays")
    ).checkpoint()
    blocks = 10 + ratings.count() // RATINGS_PER_BLOCK
    model = ALS(
        rank=rank, maxIter=10, regParam=0.05, alpha=1.0, implicitPrefs=True, userCol="user", itemCol="item",
        ratingCol="plays", numUserBlocks=blocks, numItemBlocks=blocks, seed=seed,
    ).fit(ratings)
    taste = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("taste"))
    style = model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("style"))
    products = F.zip_with("taste", "style", lambda a, b: a.cast("double") * b)
    scored = candidate_artists(ratings).join(taste, "user").join(style, "item").select(
        "user", "item", F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias("score")
    )
    top = _top(scored, "user", [F.desc("score"), "item"], k)
    return top.join(users, "user").join(items, "item").select("account_id", "rank", "artist_name", "score")


def listening_shape(p: DataFrame) -> DataFrame:
    """Per account, its share of plays in each of the 7 x 24 weekday-hour cells (a 168-long vector)."""
    cells = (
        p.where(F.col("day_num").isNotNull())
        .withColumn("cell", (F.col("day_num") - 1) * 24 + F.col("hour"))
        .groupBy("account_id").pivot("cell", list(range(168)))
        .agg(F.count(F.lit(1)))
        .na.fill(0)
    )
    assembled = VectorAssembler(inputCols=[str(i) for i in range(168)], outputCol="counts").transform(cells)
    return Normalizer(inputCol="counts", outputCol="shape", p=1.0).transform(assembled).select("account_id", "shape")


def taste_clusters(p: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """``(account_id, cluster)``: listeners grouped by the weekday-hour shape of their listening."""
    checkpoint_root(p.sparkSession)
    shapes = listening_shape(p).checkpoint()
    n = shapes.count()
    if n < 2 or k < 2:  # nothing to tell apart
        return shapes.select("account_id", F.lit(0).alias("cluster"))
    model = KMeans(k=min(k, n), seed=seed, featuresCol="shape", predictionCol="cluster").fit(shapes)
    return model.transform(shapes).select("account_id", F.col("cluster").cast("int").alias("cluster"))
