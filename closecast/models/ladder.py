"""The model ladder: two baselines and four trained models, fitted on one split, saved, and scored as reloaded."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.functions.rules import seeded_unit
from closecast.models import learners, network
from closecast.models.bundle import read_document, write_document
from closecast.operators import evaluation as ev
from closecast.operators import weights

REFERENCE = "prior_random"
TRAINED = {"logistic": LogisticRegressionModel, "boosted": GBTClassificationModel}
NETWORKS = ("network", "weighted_network")


def fit_ladder(data: DataFrame, features: list[str], path: str, seed: int = 42, max_rounds: int = 300) -> None:
    """Fits all six models on the model inputs and saves each below ``path``; the fits run side by side."""
    spark = data.sparkSession

    def baselines() -> None:
        counts = weights.class_counts(data.where(F.col("split").isin("train", "validation")))
        rate = counts[1] / max(sum(counts.values()), 1)
        write_document(spark, {"rate": float(counts[1] > counts[0]), "seed": seed}, f"{path}/majority")
        write_document(spark, {"rate": rate, "seed": seed}, f"{path}/{REFERENCE}")

    def logistic() -> None:
        learners.logistic_model(data, features).write().overwrite().save(f"{path}/logistic")

    def boosted() -> None:
        learners.fit_boosted(data, features, seed, max_rounds).model.write().overwrite().save(f"{path}/boosted")

    def networks() -> None:
        for name in NETWORKS:
            fit = learners.fit_network(data, features, seed, group_weighted=name == "weighted_network").fit
            write_document(spark, {"weights": network.state_to_json(fit.state)}, f"{path}/{name}")

    with ThreadPoolExecutor() as pool:
        for done in [pool.submit(fit) for fit in (baselines, logistic, boosted, networks)]:
            done.result()


def score_ladder(data: DataFrame, features: list[str], path: str, seed: int = 42) -> DataFrame:
    """The test and held-out rows as scored by each of the saved models."""
    spark = data.sparkSession

    def baseline(name: str) -> DataFrame:
        fitted = read_document(spark, f"{path}/{name}")
        drawn = seeded_unit(fitted["seed"], "prior", F.col("repo"), F.col("issue_id")) < fitted["rate"]
        return learners._scored(data, drawn.cast("double"), name, seed)

    def trained(name: str) -> DataFrame:
        return learners.score_trained(TRAINED[name].load(f"{path}/{name}"), data, features, name, seed)

    def neural(name: str) -> DataFrame:
        state = network.state_from_json(read_document(spark, f"{path}/{name}")["weights"])
        return learners._scored(data, network.probability_column(state, features), name, seed)

    scores = [*map(baseline, ("majority", REFERENCE)), *map(trained, TRAINED), *map(neural, NETWORKS)]
    return reduce(DataFrame.unionByName, scores)


def compare_ladder(scores: DataFrame) -> DataFrame:
    """One row per model: test and held-out F1 and precision, whether it is acceptable, and the one that is selected.

    A model is accepted if its F1 is above that of random guesses at the training rate and no repo has an F1 of 0. Of
    those, the one with the best worst repo is selected, then by F1 and name.
    """
    by = ["model", "split"]
    overall = ev.binary_metrics(scores, by).select(*by, "rows", "f1")
    worst = ev.slice_metrics(scores, by).where(~F.col("is_overall")).groupBy(*by).agg(F.min("f1").alias("worst"))
    top = ev.precision_at_k(scores, (5,), (5,), by).where(F.col("slice") == ev.OVERALL).select(*by, "p_at_k")
    metrics = overall.join(worst, by).join(top, by)

    def of(split: str, name: str):
        return F.max(F.when(F.col("split") == split, F.col(name)))

    models = metrics.groupBy("model").agg(
        F.coalesce(of("test", "rows"), F.lit(0)).alias("test_rows"), of("test", "f1").alias("f1"),
        of("test", "worst").alias("worst_repo_f1"), of("test", "p_at_k").alias("p_at_5"),
        F.coalesce(of("ood", "rows"), F.lit(0)).alias("ood_rows"), of("ood", "f1").alias("ood_f1"),
        of("ood", "p_at_k").alias("ood_p_at_5"),
    )
    # six rows in all, so windows over the whole table are small
    bar = F.max(F.when(F.col("model") == REFERENCE, F.col("f1"))).over(Window.partitionBy())
    accepted = F.coalesce((F.col("f1") > bar) & (F.col("worst_repo_f1") > 0), F.lit(False))
    best = Window.partitionBy("accepted").orderBy(F.desc("worst_repo_f1"), F.desc("f1"), "model")
    return models.withColumn("accepted", accepted).withColumn("selected", F.col("accepted") & (F.row_number().over(best) == 1))
