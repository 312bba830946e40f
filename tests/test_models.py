"""Model invariants: network gradients, training on planted signal, bundle round trip, boosted stopping."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from closecast.models import learners, network
from closecast.models.bundle import Bundle, load_bundle, save_bundle
from closecast.operators.features import FeatureSpec, Scaler, Vocabulary
from closecast.plans import models


def _loss(flat, shapes, x, y, w, pos_weight):
    z, _ = network.forward(network._unflatten(flat, shapes), x)
    return network.loss_terms(z, y, w, pos_weight).mean()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    state = network.NetworkState.fresh(5, seed=3)
    x = rng.normal(size=(12, 5))
    y = (rng.random(12) > 0.5).astype(float)
    w = rng.uniform(0.5, 2.0, size=12)
    params = state.arrays()
    z, cache = network.forward(params, x)
    grad = network._flatten(network.gradients(params, cache, z, y, w, 1.7))
    eps = 1e-6
    for i in rng.choice(len(state.params), size=40, replace=False):
        up, down = state.params.copy(), state.params.copy()
        up[i] += eps
        down[i] -= eps
        numeric = (_loss(up, state.shapes, x, y, w, 1.7) - _loss(down, state.shapes, x, y, w, 1.7)) / (2 * eps)
        assert abs(numeric - grad[i]) < 1e-6


def _f1(scores):
    r = scores.agg(
        F.count_if((F.col("probability") >= 0.5) & (F.col("target") == 1)).alias("tp"),
        F.count_if((F.col("probability") >= 0.5) & (F.col("target") == 0)).alias("fp"),
        F.count_if((F.col("probability") < 0.5) & (F.col("target") == 1)).alias("fn"),
    ).collect()[0]
    return 2 * r["tp"] / (2 * r["tp"] + r["fp"] + r["fn"])


def test_learners_find_planted_signal(planted):
    feats = ["a", "b", "noise"]
    assert _f1(learners.fit_logistic(planted, feats)) > 0.8
    net = learners.fit_network(planted, feats, max_epochs=30)
    assert _f1(net.scores) > 0.8
    assert net.fit.best_epoch >= 1


def test_boosted_stopping_round(planted):
    res = learners.fit_boosted(planted, ["a", "b", "noise"], max_rounds=60, patience=5)
    assert 1 <= res.best_round <= 60
    assert _f1(res.scores) > 0.75


def test_best_round_rule():
    assert learners.best_round([3.0, 2.0, 2.0, 2.5, 2.1, 1.9, 2.0, 2.0], 2) == (2, 4)
    assert learners.best_round([3.0, 2.0, 1.0], 5) == (3, 3)


def test_bundle_round_trip(spark, tmp_path):
    spec = FeatureSpec.build(Vocabulary(["o/a", "o/b"], ["NONE", "UNKNOWN"]),
                             Scaler({f: 1.0 for f in ["title_length"]}, {f: 2.0 for f in ["title_length"]}, 3))
    state = network.NetworkState.fresh(len(spec.feature_order), seed=5)
    path = save_bundle(spark, Bundle(spec, state, best_epoch=7), str(tmp_path / "bundle"))
    back = load_bundle(spark, path)
    assert back.spec.to_json() == spec.to_json()
    assert back.best_epoch == 7
    assert np.array_equal(back.state.params, state.params)


def test_sharded_fit_does_not_depend_on_size_and_learns_like_one_shard(planted):
    feats = ["a", "b", "noise"]
    train = planted.where(F.col("split") == "train")
    val = planted.where(F.col("split") == "validation")
    few = network.prepare_shards(train.limit(200), val, feats, "target", F.lit(1.0), seed=5)
    data = network.prepare_shards(train, val, feats, "target", F.lit(1.0), seed=5)
    for frame in (few, data):
        places = frame.select("_shard", F.spark_partition_id().alias("part")).distinct().collect()
        assert sorted((r["_shard"], r["part"]) for r in places) == [(i, i) for i in range(network.SHARDS)]
    one = network.prepare_shards(train, val, feats, "target", F.lit(1.0), seed=5, shards=1)
    several, single = (network.fit(d, feats, 1.3, seed=5, max_epochs=40) for d in (data, one))
    assert several.best_epoch >= 1
    assert min(several.val_losses) < 1.1 * min(single.val_losses) < several.val_losses[0]
    first, again = (network.fit(data, feats, 1.3, seed=5, max_epochs=2) for _ in range(2))
    np.testing.assert_allclose(again.state.params, first.state.params, rtol=1e-9, atol=1e-12)


def test_epochs_read_shards_as_blocks_of_arrays(planted):
    feats = ["a", "b", "noise"]
    train, val = planted.where("split = 'train'"), planted.where("split = 'validation'")
    blocks = network.prepare_shards(train, val, feats, "target", F.lit(2.0), seed=5).collect()
    assert len(blocks) == network.SHARDS
    for name, split in (("x", "train"), ("val_x", "validation")):
        got = np.concatenate([np.frombuffer(b[name]).reshape(-1, 3) for b in blocks])
        want = planted.where(F.col("split") == split).select(feats).toPandas().to_numpy()
        np.testing.assert_array_equal(got[np.argsort(got[:, 0])], want[np.argsort(want[:, 0])])
    assert sum(np.frombuffer(b["weight"]).sum() for b in blocks) == 2 * train.count()


def test_seed_sweep_in_threads_equals_each_seed_alone(spark, sf0001):
    got = models.seed_sweep(spark, sf0001, seeds=(42, 123), max_rounds=20).toPandas()
    assert set(got.seed) == {42, 123} and len(got) > 2
    alone = models.seed_sweep(spark, sf0001, seeds=(123,), max_rounds=20).toPandas()
    a = got[got.seed == 123].sort_values("slice").reset_index(drop=True)
    b = alone.sort_values("slice").reset_index(drop=True)
    assert a.equals(b)
    assert (got.groupby("seed").best_round.nunique() == 1).all()


def test_group_weights_count_every_repo_alike(planted):
    feats = ["a", "b", "noise"]
    # the one small repo has the opposite labels; only group weights make the network heed it
    rows = planted.where("repo != 'r2' or issue_id % 4 = 0").withColumns({
        "noise": (F.col("repo") == "r2").cast("double"), "target": F.when(F.col("repo") == "r2", 1 - F.col("target")).otherwise(F.col("target")),
    })
    plain, weighted = (
        learners.fit_network(rows, feats, group_weighted=flag, max_epochs=12, patience=12, shards=2).scores.where("repo = 'r2'")
        for flag in (False, True)
    )
    loss = F.avg(F.abs(F.col("target") - F.col("probability")))
    assert weighted.agg(loss).collect()[0][0] < plain.agg(loss).collect()[0][0]


def test_a_fit_has_no_more_tasks_than_its_rows_fill(spark, planted, monkeypatch):
    fitted = []
    fit = learners.GBTClassifier.fit
    monkeypatch.setattr(learners.GBTClassifier, "fit", lambda self, rows: fitted.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    learners.fit_boosted(planted.repartition(30), ["a", "b", "noise"], max_rounds=2)
    monkeypatch.setattr(learners, "TASK_ROWS", 600)
    learners.fit_boosted(planted.repartition(30), ["a", "b", "noise"], max_rounds=2)
    assert set(fitted) == {1, 3}  # 1,800 training rows
