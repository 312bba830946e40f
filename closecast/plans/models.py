"""Training, comparison and scoring jobs over a snapshot folder.

The model inputs and the production bundle are built once for each state of a
snapshot and kept below the checkpoint folder; later jobs, in this process or
another, read them from there.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.models import dataset, experiments, ladder, learners
from closecast.models.bundle import MODEL_VERSION, Bundle, Preprocessing, load_bundle, save_bundle
from closecast.operators import cleaning as cleaning_ops
from closecast.operators import evaluation as ev
from closecast.operators import explain, gates, history
from closecast.operators import requests as req
from closecast.operators import sampling, scoring, triage
from closecast.operators.features import FeatureSpec, model_columns, raw_feature_columns
from closecast.plans.cleaning import cleaned
from closecast.plans.features import feature_rows
from closecast.session import configure, is_written, source_path, work_path
from closecast.sources import landing
from closecast.sources.tables import anchors_at, load, registry_at

SEEDS = (42, 123, 256, 789, 1001)


def snapshot_key(spark: SparkSession, root: str) -> tuple:
    """Names the present state of a snapshot: its folder, the number of landed items and their files' latest change."""
    changed = F.max("_metadata.file_modification_time")
    return root, *load(spark, root, "issue_items").agg(F.count(F.lit(1)), changed).collect()[0]


def training_data(spark: SparkSession, root: str, seed: int = 42) -> dataset.TrainingData:
    """The written model inputs and fitted preprocessing of the snapshot, built on first use."""
    configure(spark)
    path = source_path(spark, f"training-data-{seed}", str(snapshot_key(spark, root)))
    if not is_written(spark, f"{path}/preprocessing/spec"):
        built = dataset.build(feature_rows(spark, root), seed=seed)
        landing.write_table(built.matrix, f"{path}/matrix", ["split"])
        Preprocessing(built.spec, built.history).save(f"{path}/preprocessing")
    fitted = Preprocessing.load(spark, f"{path}/preprocessing")
    return dataset.TrainingData(spark.read.parquet(f"{path}/matrix"), fitted.spec, fitted.history)


def build_training_features(spark: SparkSession, root: str) -> DataFrame:
    """Writes the leak-free model inputs (by split), labels, encoders and author history; returns the inputs."""
    data = training_data(spark, root)
    out = work_path(spark, "training_features")
    landing.write_table(data.matrix.select("repo", "issue_id", "split", "target"), f"{out}/labels", ["split"])
    Preprocessing(data.spec, data.history).save(f"{out}/preprocessing")
    return data.matrix


FLAGS = ["body_has_code_block", "body_has_stacktrace", "body_has_url", "is_weekend"]


def _model_inputs(matrix: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """``keep`` and the features in their fixed order; flags and category columns are integers."""
    whole = {*FLAGS, *spec.vocabulary.feature_names}
    return matrix.select(*keep, *[F.col(f"`{f}`").cast("int" if f in whole else "double").alias(f) for f in spec.feature_order])


def train_features_table(spark: SparkSession, root: str) -> DataFrame:
    """Writes the model inputs of the training domain by split, in a fixed column order, and returns them as written."""
    data = training_data(spark, root)
    table = _model_inputs(data.matrix.where(F.col("split") != dataset.OOD), data.spec, ["repo", "issue_id", "split", "target"])
    path = landing.write_table(table, work_path(spark, "train_features"), ["split"])
    return landing.read_table(spark, path, table.schema).select(*[f"`{c}`" for c in table.columns])


def apply_features(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs of the held-out issues from the saved and reloaded preprocessing; nothing is fitted again."""
    data = training_data(spark, root)
    path = Preprocessing(data.spec, data.history).save(work_path(spark, "preprocessing"))
    fitted = Preprocessing.load(spark, path)
    new = feature_rows(spark, root).where(F.col("domain") == "ood")
    return _model_inputs(fitted.transform(new, ["repo", "issue_id"]), fitted.spec, ["repo", "issue_id"])


def triage_open_issues(spark: SparkSession, root: str) -> DataFrame:
    """Scores every open issue with the saved production bundle, author history included."""
    configure(spark)
    bundle = load_bundle(spark, bundle_path(spark, root))
    anchors = anchors_at(spark, root)
    issues = triage.open_issues(load(spark, root, "issue_items"))
    keep = ["repo", "issue_id", "title", "created_at"]
    return triage.triage(bundle.preprocessing.transform(issues, keep), bundle, registry_at(spark, root), anchors)


def _features(data: dataset.TrainingData) -> list[str]:
    return data.spec.feature_order


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    data = training_data(spark, root)
    return learners.fit_logistic(data.matrix, _features(data))


def fit_boosted(spark: SparkSession, root: str) -> DataFrame:
    data = training_data(spark, root)
    res = learners.fit_boosted(data.matrix, _features(data))
    return res.scores.withColumn("best_round", F.lit(res.best_round)).withColumn("stop_round", F.lit(res.stop_round))


def fit_network(spark: SparkSession, root: str) -> DataFrame:
    data = training_data(spark, root)
    res = learners.fit_network(data.matrix, _features(data))
    return res.scores.withColumn("best_epoch", F.lit(res.fit.best_epoch))


def _weighted_bundle(spark: SparkSession, root: str, seed: int = 42) -> tuple[Bundle, learners.NetworkResult]:
    data = training_data(spark, root, seed)
    res = learners.fit_network(data.matrix, _features(data), seed=seed, group_weighted=True)
    return Bundle(data.spec, res.fit.state, "weighted_network", best_epoch=res.fit.best_epoch, history=data.history), res


def _bundle_folder(spark: SparkSession, root: str) -> str:
    return source_path(spark, f"bundle-{MODEL_VERSION}", str(snapshot_key(spark, root)))


def fit_weighted_network(spark: SparkSession, root: str) -> DataFrame:
    """Trains the production network, saves its bundle for the jobs that score with it and returns its scores."""
    bundle, res = _weighted_bundle(spark, root)
    save_bundle(spark, bundle, _bundle_folder(spark, root))
    return res.scores.withColumn("best_epoch", F.lit(res.fit.best_epoch))


def bundle_path(spark: SparkSession, root: str) -> str:
    """The saved production bundle of the snapshot, trained on first use."""
    path = _bundle_folder(spark, root)
    if not is_written(spark, f"{path}/network"):
        save_bundle(spark, _weighted_bundle(spark, root)[0], path)
    return path


def freeze_golden(spark: SparkSession, root: str, n: int = 25, seed: int = 42) -> DataFrame:
    """Freezes a golden regression set with the production bundle of the snapshot.

    Scores the test split with the saved bundle, picks the coverage sample
    (one issue per repo and label, then quotas by the positive rate) and gives
    each picked issue its raw request fields (from the copy cleaning kept), true
    label, expected class, probability (6 places) and confidence band. The
    result has the shape of ``golden_issues``, so the F1 floor and the
    regression check apply to it unchanged.
    """
    data = training_data(spark, root)
    bundle = load_bundle(spark, bundle_path(spark, root))
    prob = learners.network.probability_column(bundle.state, bundle.spec.feature_order)
    # scored once: the sample and the probability lookup both read the test scores, and the sample is
    # joined three times
    test = learners._scored(data.matrix, prob, bundle.model, seed).where(F.col("split") == "test")
    test = test.checkpoint(eager=True)
    picked = sampling.coverage_sample(test, n=n, seed=seed).checkpoint(eager=True)
    kept = cleaning_ops.kept_copies(
        load(spark, root, "issue_items"), registry_at(spark, root), anchors_at(spark, root), carry=("created_at",)
    )
    return gates.freeze_golden(picked, test, kept)


def train_model_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Fits baselines and candidates on one split, saves and reloads each, writes all scores and compares the models."""
    data = training_data(spark, root)
    out = work_path(spark, "model_ladder")
    ladder.fit_ladder(data.matrix, _features(data), f"{out}/models")
    scores = ladder.score_ladder(data.matrix, _features(data), f"{out}/models")
    path = landing.write_table(scores, f"{out}/scores", ["model", "split"])
    return ladder.compare_ladder(landing.read_table(spark, path, scores.schema))


def backtest_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Refits the production network at the start of each quarter on what was known then and scores that quarter."""
    return experiments.backtest(feature_rows(spark, root).where(F.col("domain") == "train"), anchors_at(spark, root).horizon_hours)


def text_model_gain(spark: SparkSession, root: str) -> DataFrame:
    """What the words of title and body add to the logistic model."""
    data = training_data(spark, root)
    return experiments.text_gain(data.matrix, _features(data), cleaned(spark, root).select("repo", "issue_id", "title", "body"))


def seed_sweep(spark: SparkSession, root: str, seeds=SEEDS, max_rounds: int = 300) -> DataFrame:
    """Boosted trees refitted per seed with a fresh validation split and the fixed seed-42 test split.

    The fits are independent, so they are submitted from a thread pool and
    Spark runs their jobs side by side instead of one seed after another.
    """
    data42 = training_data(spark, root, 42)
    base = data42.matrix
    features = data42.spec.feature_order

    def one(seed: int) -> DataFrame:
        fitting = base.where(F.col("split").isin("train", "validation")).drop("split")
        resplit = sampling.exact_holdout(fitting, "target", 0.2, seed, "validation", ["repo", "issue_id"])
        resplit = resplit.withColumn("split", F.when(F.col(sampling.HOLDOUT), "validation").otherwise("train"))
        data = resplit.drop(sampling.HOLDOUT).unionByName(base.where(F.col("split").isin("test", "ood")))
        res = learners.fit_boosted(data, features, seed=seed, max_rounds=max_rounds)
        per = ev.slice_metrics(res.scores.where(F.col("split") == "test"), ["model", "seed", "split"])
        return per.select("seed", F.col("repo").alias("slice"), "rows", "f1", F.lit(res.best_round).alias("best_round"))

    with ThreadPoolExecutor(max_workers=len(seeds)) as pool:
        frames = list(pool.map(one, seeds))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def model_bundle_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Scores the test and held-out rows with a fitted bundle before and after a save and reload."""
    bundle, res = _weighted_bundle(spark, root)
    path = save_bundle(spark, bundle, work_path(spark, "bundle"))
    loaded = load_bundle(spark, path)
    data = training_data(spark, root)
    before = learners._scored(data.matrix, learners.network.probability_column(bundle.state, bundle.spec.feature_order),
                              "weighted_network", 42)
    after = learners._scored(data.matrix, learners.network.probability_column(loaded.state, loaded.spec.feature_order),
                             "weighted_network", 42)
    joined = before.select("split", "repo", "issue_id", F.col("probability").alias("p_before")).join(
        after.select("repo", "issue_id", F.col("probability").alias("p_after")), ["repo", "issue_id"]
    )
    return joined.withColumn("identical", F.col("p_before") == F.col("p_after")).withColumn(
        "same_spec", F.lit(loaded.spec.to_json() == bundle.spec.to_json())
    )


def train_and_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean, featurise, train the weighted network, rank and evaluate; writes the run metrics document."""
    bundle, res = _weighted_bundle(spark, root)
    out = work_path(spark, "run")
    save_bundle(spark, bundle, f"{out}/bundle")
    scores = res.scores.cache()
    report = gates.run_report(scores).cache()
    landing.write_report(gates.nested_run_report(report), f"{out}/metrics")
    return report.withColumn("best_epoch", F.lit(bundle.best_epoch))


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Scores every valid request with the saved production bundle of the snapshot."""
    configure(spark)
    bundle = load_bundle(spark, bundle_path(spark, root))
    valid = req.validate_requests(load(spark, root, "prediction_requests")).where(F.col("is_valid"))
    return scoring.predict(valid, bundle, registry_at(spark, root), ["request_id", "batch_id", "pos", "repo"])


def explain_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The three features that drove each valid request's prediction."""
    bundle = load_bundle(spark, bundle_path(spark, root))
    means = explain.feature_means(training_data(spark, root).matrix, bundle.spec.feature_order)
    valid = req.validate_requests(load(spark, root, "prediction_requests")).where(F.col("is_valid"))
    return explain.explain(scoring.serving_inputs(valid, bundle, ["request_id"]), bundle, means, ["request_id"])


def serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """Golden issues whose class through the serving path differs from the offline (training-rule) class."""
    configure(spark)
    bundle = load_bundle(spark, bundle_path(spark, root))
    golden = load(spark, root, "golden_issues").select(
        "issue_id", "repo", "title", "body", "author_association", "user_login",
        F.col("created_at").alias("created_at_text"),
        F.col("created_at").try_cast("timestamp").alias("created_at"),
        "expected_class", "true_label",
    )
    offline_rows = history.with_asof_count(bundle.history, golden.select("repo", "issue_id", "user_login", "created_at",
                                                                 "title", "body", "author_association"))
    raw = raw_feature_columns()
    raw["author_prior_count"] = F.col("author_prior_count")
    p = learners.network.probability_column(bundle.state, bundle.spec.feature_order)
    offline = offline_rows.select("repo", "issue_id", *model_columns(bundle.spec, raw)).select(
        "repo", "issue_id", p.alias("offline_probability")
    )
    served = scoring.predict(golden, bundle, registry_at(spark, root), ["repo", "issue_id", "expected_class"])
    both = served.join(offline, ["repo", "issue_id"])
    return both.select(
        "repo", "issue_id", "expected_class",
        F.col("probability").alias("serving_probability"), "offline_probability",
        F.col("predicted_class").alias("serving_class"),
        (F.col("offline_probability") >= 0.5).alias("offline_class"),
    ).where(F.col("serving_class") != F.col("offline_class"))


def predict_batches(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of every accepted request batch: one row per request with its batch size and position.

    One invalid request rejects its whole batch. The verdict per batch is an
    aggregation with partial counts before the shuffle, joined back to the
    valid requests by batch id, so a batch holding a large share of all
    requests is never gathered into one row or one task; ``pos`` orders the
    requests of a batch.
    """
    configure(spark)
    bundle = load_bundle(spark, bundle_path(spark, root))
    validated = req.validate_requests(load(spark, root, "prediction_requests")).where(F.col("batch_id").isNotNull())
    verdict = validated.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(~F.col("is_valid")).alias("_invalid")
    ).where(F.col("_invalid") == 0).select("batch_id", "total")
    accepted = validated.where(F.col("is_valid")).join(verdict, "batch_id")
    keep = ["batch_id", "total", "pos", "request_id", "repo"]
    scored = scoring.predict(accepted, bundle, registry_at(spark, root), keep)
    fields = ["p_close_7d", "predicted_class", "confidence_band", "scope_caveat", "model_version"]
    return scored.select("batch_id", "total", "pos", "request_id", *fields)


def _weaknesses(test: DataFrame) -> list[str]:
    """Where the model's own test scores call for care: repos below its overall F1, and how far its probabilities are off."""
    f1 = {r["repo"]: r["f1"] for r in ev.slice_metrics(test).select("repo", "f1").collect()}  # one row per training repo
    overall = f1.pop(ev.OVERALL, 0.0)
    found = [f"{repo}: test F1 {value:.2f}, below {overall:.2f} over all repos" for repo, value in sorted(f1.items()) if value < overall]
    off = ev.calibration_report(test).agg(F.max("calibration_error")).collect()[0][0]
    return found if off is None else [*found, f"probabilities differ from observed rates by {off:.2f} on average"]


def model_info(spark: SparkSession, root: str) -> DataFrame:
    """What the production bundle is: version, architecture, features, training repos, metrics and limits."""
    configure(spark)
    bundle = load_bundle(spark, bundle_path(spark, root))
    data = training_data(spark, root)
    prob = learners.network.probability_column(bundle.state, bundle.spec.feature_order)
    scores = learners._scored(data.matrix, prob, bundle.model, 42)
    report = gates.run_report(scores, bundle.model, 42)
    limits = _weaknesses(scores.where(F.col("split") == "test"))
    return report.select(
        F.lit(bundle.version).alias("model_version"),
        F.lit(f"network {len(bundle.spec.feature_order)}-64-32-1 ({bundle.model})").alias("architecture"),
        F.array(*[F.lit(f) for f in bundle.spec.feature_order]).alias("features"),
        F.array(*[F.lit(r) for r in bundle.train_repos]).alias("train_repos"),
        F.lit(bundle.best_epoch).alias("best_epoch"),
        "f1", "p_at_5", "ood_p_at_5", "f1_pass", "p5_pass", "ood_p5_pass",
        F.array(*[F.lit(x) for x in limits]).alias("known_limitations"),
    )
