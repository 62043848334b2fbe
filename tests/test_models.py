"""Model jobs: skip prediction quality, recommendations of unplayed artists, ids and clusters."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from playlog.operators import models
from playlog.plans import models as model_jobs
from playlog.plans.common import plays_with_account


def test_skip_model_quality(spark, data_root):
    row = model_jobs.skip_prediction_model(spark, f"{data_root}/sf0.01").first()
    assert row.train_rows > 0 and row.test_rows > 0
    assert row.auc >= 0.85


def test_skip_model_holds_few_plays_per_task(spark, small_dir, monkeypatch):
    monkeypatch.setattr(models, "PLAYS_PER_TASK", 100)
    p = plays_with_account(spark, small_dir).withColumns({"conn_country": F.lit("AU"), "offline": F.lit(False)}).limit(1000)
    inputs = models.skip_inputs(p)
    assert inputs.rdd.getNumPartitions() == 11 and inputs.count() == 1000


def test_dense_ids_are_unique_and_dense(spark, small_dir):
    p = plays_with_account(spark, small_dir)
    ids = models.dense_ids(p, "artist_name", "item", buckets=16).collect()
    n = p.select("artist_name").distinct().count()
    assert sorted(r.item for r in ids) == list(range(n))


def test_recommendations_are_unplayed(spark, small_dir):
    p = plays_with_account(spark, small_dir)
    recs = models.recommend_artists(p, k=5)
    played = p.select("account_id", "artist_name").distinct()
    assert recs.join(played, ["account_id", "artist_name"]).count() == 0
    per_user = {r.account_id: r.n for r in recs.groupBy("account_id").count().toDF("account_id", "n").collect()}
    assert set(per_user.values()) == {5}
    assert set(per_user) == {r.account_id for r in p.select("account_id").distinct().collect()}


def test_recommendations_beat_popularity_on_hidden_plays(spark):
    # Made-up plays: 20 listeners of artists 0-29 and 60 of artists 30-59, each knowing half of its group's artists.
    rng = random.Random(3)
    rows, hidden = [], {}
    for account in range(80):
        group = range(30) if account < 20 else range(30, 60)
        known = rng.sample(group, 15)
        hidden[account] = {f"artist {i}" for i in group if i not in known}
        rows += [(account, f"artist {i}") for i in known for _ in range(rng.randint(1, 5))]
    recs = models.recommend_artists(spark.createDataFrame(rows, "account_id long, artist_name string"), k=5).collect()
    hits = sum(r.artist_name in hidden[r.account_id] for r in recs)

    fans = Counter(name for _, name in set(rows))
    played = {(a, n) for a, n in rows}
    popular = [(a, n) for a in hidden for n in [n for n, _ in fans.most_common() if (a, n) not in played][:5]]
    assert len(recs) == len(popular) == 400
    assert hits > 1.2 * sum(n in hidden[a] for a, n in popular)


def test_recommendations_score_no_cross_product(spark, small_dir):
    plan = models.recommend_artists(plays_with_account(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_clusters_separate_different_habits(spark):
    # Made-up plays: three listeners on Monday mornings, three on Saturday nights.
    rows = [(a, 2 if a < 3 else 7, (8 if a < 3 else 22) + i % 2) for a in range(6) for i in range(10 + a)]
    found = {r.account_id: r.cluster for r in models.taste_clusters(spark.createDataFrame(rows, "account_id long, day_num int, hour int"), k=2).collect()}
    assert found[0] == found[1] == found[2] != found[3] == found[4] == found[5]


def test_clusters_cover_every_listener(spark, small_dir):
    p = plays_with_account(spark, small_dir)
    got = model_jobs.listener_taste_clusters(spark, small_dir).collect()
    assert {r.account_id for r in got} == {r.account_id for r in p.where("date IS NOT NULL").select("account_id").distinct().collect()}


def test_one_listener_is_one_cluster(spark, small_dir):
    from playlog.operators.models import taste_clusters
    from playlog.plans.common import plays_with_account

    p = plays_with_account(spark, small_dir)
    one = p.where(p.account_id == p.first().account_id)
    assert [r.cluster for r in taste_clusters(one).collect()] == [0]
