"""Learners over the model-input table: logistic regression, boosted trees, networks.

All of them read a table with a ``split`` column ('train', 'validation',
'test', 'ood'), the label ``target`` and the feature columns of a
``FeatureSpec``; each returns scored rows in the layout of ``model_scores``
(model, seed, split, repo, issue_id, target, probability) for the test and
held-out rows. Training rows never reach the driver: MLlib learners aggregate
gradients and histograms on the executors, and the network trains per shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.models import network
from closecast.operators import curves, weights

SCORED = ["model", "seed", "split", "repo", "issue_id", "target", "probability"]
EVALUATED = ("test", "ood")
# Rows in a task of a fit. Each round or iteration of a fit runs jobs over all tasks, so small ones cost more than their rows.
TASK_ROWS = 50_000


def _split(df: DataFrame, *names: str) -> DataFrame:
    return df.where(F.col("split").isin(*names))


def _scored(df: DataFrame, prob: Column, model: str, seed: int) -> DataFrame:
    return _split(df, *EVALUATED).select(
        F.lit(model).alias("model"), F.lit(seed).cast("int").alias("seed"), "split", "repo", "issue_id",
        F.col("target").cast("int").alias("target"), prob.cast("double").alias("probability"),
    )


def _assembled(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def dealt(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """The rows, of which there are ``counts`` per class, in as many tasks as they fill."""
    return rows.repartition(max(1, math.ceil(sum(counts.values()) / TASK_ROWS)), "repo", "issue_id")


def _positive_probability(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("_p", vector_to_array("probability")[1])


def logistic_model(data: DataFrame, features: list[str], max_iter: int = 1000) -> LogisticRegressionModel:
    """L2 logistic regression (C = 1) with balanced class weights on all non-test training rows."""
    fitting = _split(data, "train", "validation")
    w = weights.class_weight_values(weights.class_counts(fitting), weights.BALANCED)
    wcol = weights.weight_column({k: v for k, v in w.items() if v is not None}, F.col("target"))
    total_weight = fitting.select(F.sum(wcol)).collect()[0][0] or 1.0
    lr = LogisticRegression(featuresCol="features", labelCol="target", weightCol="_w",
                            regParam=1.0 / total_weight, elasticNetParam=0.0, standardization=False,
                            maxIter=max_iter, tol=1e-9)
    return lr.fit(_assembled(fitting.withColumn("_w", wcol), features))


def score_trained(model, data: DataFrame, features: list[str], name: str, seed: int = 42) -> DataFrame:
    """The test and held-out rows as scored by a fitted Spark ML model."""
    scored = _positive_probability(model, _assembled(_split(data, *EVALUATED), features))
    return _scored(scored, F.col("_p"), name, seed)


def fit_logistic(data: DataFrame, features: list[str], seed: int = 42, max_iter: int = 1000) -> DataFrame:
    return score_trained(logistic_model(data, features, max_iter), data, features, "logistic", seed)


@dataclass
class BoostedResult:
    model: GBTClassificationModel
    scores: DataFrame
    best_round: int
    stop_round: int
    val_losses: list[float]


def best_round(losses: list[float], patience: int) -> tuple[int, int]:
    """(best round, stopping round) of a validation curve; only strictly lower losses improve."""
    best, best_i, stop = float("inf"), 0, len(losses)
    for i, loss in enumerate(losses, start=1):
        if loss < best:
            best, best_i = loss, i
        elif i - best_i >= patience:
            stop = i
            break
    return best_i, stop


def fit_boosted(data: DataFrame, features: list[str], seed: int = 42, max_rounds: int = 300, depth: int = 4,
                step: float = 0.1, patience: int = curves.PATIENCE["boosted"]) -> BoostedResult:
    """Class-weighted (ratio) boosted trees; the size is chosen by validation log loss with patience."""
    train = _split(data, "train")
    counts = weights.class_counts(train)
    w = weights.class_weight_values(counts, weights.RATIO)
    wcol = weights.weight_column({k: v for k, v in w.items() if v is not None}, F.col("target"))
    gbt = GBTClassifier(featuresCol="features", labelCol="target", weightCol="_w", maxIter=max_rounds,
                        maxDepth=depth, stepSize=step, seed=seed, maxBins=32)
    train_v = _assembled(dealt(train, counts).withColumn("_w", wcol), features).cache()
    val = _assembled(_split(data, "validation").withColumn("_w", F.lit(1.0)), features)  # unweighted loss
    # Boosting is deterministic here, so the first k rounds of any fit are the same trees: grow the
    # fitted size geometrically and stop once the validation curve has run out of patience.
    size = min(max_rounds, 2 * patience)
    while True:
        model = gbt.copy({gbt.maxIter: size}).fit(train_v)
        losses = list(model.evaluateEachIteration(val))  # logistic loss per round
        best, stop = best_round(losses, patience)
        if stop < size or size >= max_rounds:
            break
        size = min(max_rounds, 2 * size)
    best = max(best, 1)
    if best < size:
        model = gbt.copy({gbt.maxIter: best}).fit(train_v)
    train_v.unpersist()
    return BoostedResult(model, score_trained(model, data, features, "boosted", seed), best, stop, losses)


@dataclass
class NetworkResult:
    scores: DataFrame
    fit: network.FitResult


def fit_network(data: DataFrame, features: list[str], seed: int = 42, group_weighted: bool = False,
                max_epochs: int = network.MAX_EPOCHS, patience: int = network.PATIENCE,
                shards: int = network.SHARDS) -> NetworkResult:
    """The feed-forward network; ``group_weighted`` adds equal-share repo weights to the training loss.

    It trains in ``shards`` tasks; with more of them, each one trains on fewer rows between two averages.
    """
    train = _split(data, "train")
    counts = weights.class_counts(train)
    pos_weight = (counts[0] / counts[1]) if counts[1] else 1.0
    wcol = F.lit(1.0)
    if group_weighted:
        train, wcol = train.join(weights.group_weights(train).select("repo", "weight"), "repo"), F.col("weight")
    shards = network.prepare_shards(train, _split(data, "validation"), features, "target", wcol, seed, shards)
    result = network.fit(shards, features, pos_weight, seed, max_epochs=max_epochs, patience=patience)
    prob = network.probability_column(result.state, features)
    name = "weighted_network" if group_weighted else "network"
    return NetworkResult(_scored(data, prob, name, seed), result)
