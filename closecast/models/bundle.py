"""Model bundles: fitted preprocessing, author history and network weights, saved and loaded together.

The fitted values are small JSON documents and the author history is a table, all written through Spark, so a bundle can
live on any file system that the cluster uses. Loading one never refits anything.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closecast.models import network
from closecast.operators import features as feat
from closecast.operators import history

MODEL_VERSION = "0.1.0"
HISTORY = "user_login string, created_at timestamp"


def write_document(spark: SparkSession, document: dict, path: str) -> None:
    """Writes one JSON document as a text file of its own folder."""
    spark.createDataFrame([(json.dumps(document),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_document(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(path).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one document at {path}")
    return json.loads(rows[0]["value"])


def _read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY).parquet(f"{path}/author_history")


@dataclass
class Preprocessing:
    """What model inputs need besides the issue itself: vocabularies, scaler, column order and author history.

    ``history`` has a row (user_login, created_at) for each fitting row; it grows with them and stays a table.
    """

    spec: feat.FeatureSpec
    history: DataFrame

    def save(self, path: str) -> str:
        """Writes both below ``path``, the document ``spec`` last."""
        self.history.select("user_login", "created_at").write.mode("overwrite").parquet(f"{path}/author_history")
        write_document(self.history.sparkSession, json.loads(self.spec.to_json()), f"{path}/spec")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> Preprocessing:
        spec = feat.FeatureSpec.from_json(json.dumps(read_document(spark, f"{path}/spec")))
        return Preprocessing(spec, _read_history(spark, path))

    def transform(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """Model inputs of new issues, from their unscaled text and time features.

        An author counts with the fitting rows created no later than the issue. New issues never count for each other, so a
        row's result depends on that row alone. Needs repo, issue_id, user_login, created_at and author_association.
        """
        return feat.assemble_from_raw(history.with_asof_count(self.history, rows), self.spec, keep)


@dataclass
class Bundle:
    spec: feat.FeatureSpec
    state: network.NetworkState
    model: str = "weighted_network"
    version: str = MODEL_VERSION
    best_epoch: int = 0
    history: DataFrame | None = None

    @property
    def train_repos(self) -> list[str]:
        return list(self.spec.vocabulary.repos)

    @property
    def preprocessing(self) -> Preprocessing:
        return Preprocessing(self.spec, self.history)


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> str:
    """Writes the preprocessing with its author history (or an empty one) below ``path``, and the document ``network`` last."""
    document = {
        "model": bundle.model,
        "version": bundle.version,
        "best_epoch": bundle.best_epoch,
        "architecture": f"{len(bundle.spec.feature_order)}-64-32-1",
        "spec": json.loads(bundle.spec.to_json()),
        "weights": network.state_to_json(bundle.state),
    }
    history_rows = spark.createDataFrame([], HISTORY) if bundle.history is None else bundle.history
    Preprocessing(bundle.spec, history_rows).save(f"{path}/preprocessing")
    write_document(spark, document, f"{path}/network")
    return path


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    document = read_document(spark, f"{path}/network")
    spec = feat.FeatureSpec.from_json(json.dumps(document["spec"]))
    return Bundle(spec, network.state_from_json(document["weights"]), document["model"], document["version"],
                  int(document["best_epoch"]), _read_history(spark, f"{path}/preprocessing"))
