"""Leak-free training data: split, fitted preprocessing, history and model inputs.

Order of work: features that need no fitting come with the rows; the
training-domain rows are split exactly (test first, then validation);
vocabularies and the scaler are fitted on the non-test rows; those rows count
their author's earlier rows, while test and held-out rows look the author up
as of their creation time in the non-test history. Nothing fitted ever sees
test or held-out rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.operators import features as feat
from closecast.operators import history, sampling

KEY = ["repo", "issue_id"]
MATRIX_KEEP = ["repo", "issue_id", "user_login", "domain", "split", "target"]
TRAIN, VALIDATION, TEST, OOD = "train", "validation", "test", "ood"


@dataclass
class TrainingData:
    """Model inputs for every cleaned row (column ``split``), the fitted spec and the history source."""

    matrix: DataFrame
    spec: feat.FeatureSpec
    history: DataFrame


def build(rows: DataFrame, seed: int = 42, fraction: float = 0.2) -> TrainingData:
    """Splits cleaned rows with unscaled features, fits the preprocessing and gives every row its model inputs."""
    # cut lineage twice: cleaning feeds several branches, and the split feeds three
    raw = rows.checkpoint(eager=True)
    train_domain = raw.where(F.col("domain") == "train")
    split = sampling.stratified_split(train_domain, seed=seed, fraction=fraction).checkpoint(eager=True)
    fitting = split.where(F.col("split") != TEST)
    probes = split.where(F.col("split") == TEST).unionByName(
        raw.where(F.col("domain") == "ood").withColumn("split", F.lit(OOD))
    )
    return fit(fitting, probes)


def fit(fitting: DataFrame, probes: DataFrame) -> TrainingData:
    """Fits the preprocessing on the rows ``fitting`` and gives them and the rows ``probes`` their model inputs.

    Both need the column ``split`` and unscaled features; ``fitting`` has the splits 'train' and 'validation'.
    """
    # one scan: prior counts of the fitting rows and as-of counts of the others
    matrix, spec = model_inputs(history.with_history_counts(fitting, probes), fitting)
    return TrainingData(matrix, spec, fitting.select("user_login", "created_at"))


def model_inputs(rows: DataFrame, fitting: DataFrame) -> tuple[DataFrame, feat.FeatureSpec]:
    """Model inputs of rows that have their author counts, and the preprocessing fitted on those of them in ``fitting``."""
    vocab = feat.fit_vocabulary(fitting)
    scaler = feat.fit_scaler(rows.where(F.col("split").isin(TRAIN, VALIDATION)))
    spec = feat.FeatureSpec.build(vocab, scaler)
    return feat.assemble_from_raw(rows, spec, MATRIX_KEEP), spec
