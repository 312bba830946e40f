"""Leak-free features: text and time parts, category vocabularies, one-hot codes and scaling.

Anything fitted (vocabularies, scaler moments) is computed from training rows
only, returned to the driver, and applied to any table as literal expressions,
so applying it is a map-only projection.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.text import TRAINING, text_feature_columns, time_feature_columns
from closecast.operators.scan import segmented_scan

TEXT_FEATURES = [
    "title_length", "body_length", "body_word_count",
    "body_has_code_block", "body_has_stacktrace", "body_has_url",
]
TIME_FEATURES = ["hour_of_day", "day_of_week", "is_weekend", "month"]
MAGNITUDE_FEATURES = [
    "title_length", "body_length", "body_word_count", "hour_of_day", "day_of_week", "month",
    "author_prior_count",
]
UNKNOWN_ASSOCIATION = "UNKNOWN"


def association(col: Column) -> Column:
    return F.coalesce(col, F.lit(UNKNOWN_ASSOCIATION))


def category_values(train: DataFrame) -> DataFrame:
    """(column, value): distinct repos and associations of training rows."""
    return train.select(F.lit("repo").alias("column"), F.col("repo").alias("value")).unionByName(
        train.select(F.lit("author_association").alias("column"), association(F.col("author_association")).alias("value"))
    ).where(F.col("value").isNotNull()).distinct()


def vocabulary_table(train: DataFrame) -> DataFrame:
    """(column, value, position): distinct repos and associations of training rows in binary order.

    Positions come from a range-partitioned scan, so no column's values are ever gathered into one task.
    """
    placed = segmented_scan(category_values(train), ["column"], ["value"], inclusive=False, out="position")
    return placed.withColumn("position", F.col("position").cast("int"))


@dataclass
class Vocabulary:
    repos: list[str]
    associations: list[str]

    @property
    def feature_names(self) -> list[str]:
        return [f"repo_{r}" for r in self.repos] + [f"aa_{a}" for a in self.associations]


def fit_vocabulary(train: DataFrame) -> Vocabulary:
    """Distinct values per column in code-point order, which is the binary order of their UTF-8 text.

    Every value becomes a feature of every row, so a table that can be encoded has few enough of them for the driver.
    """
    by_col: dict[str, list[str]] = {"repo": [], "author_association": []}
    for r in category_values(train).collect():
        by_col[r["column"]].append(r["value"])
    return Vocabulary(sorted(by_col["repo"]), sorted(by_col["author_association"]))


def one_hot_columns(vocab: Vocabulary, repo: Column, assoc: Column) -> dict[str, Column]:
    """0/1 columns per vocabulary value; unseen values give all zeros."""
    cols = {f"repo_{r}": F.when(repo == F.lit(r), 1).otherwise(0).cast("int") for r in vocab.repos}
    a = association(assoc)
    cols.update({f"aa_{v}": F.when(a == F.lit(v), 1).otherwise(0).cast("int") for v in vocab.associations})
    return cols


def one_hot_long(df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Long form: one row per (row, vocabulary entry) with feature name and 0/1 value."""
    entries = F.from_json(F.lit(json.dumps(vocab.feature_names)), "array<string>")  # folded into one literal
    own = F.array(F.concat(F.lit("repo_"), "repo"), F.concat(F.lit("aa_"), association(F.col("author_association"))))
    rows = df.select("repo", "issue_id", own.alias("own"), F.explode(entries).alias("feature"))
    return rows.select("repo", "issue_id", "feature", F.array_contains("own", F.col("feature")).cast("int").alias("value"))


@dataclass
class Scaler:
    """Mean and population deviation per magnitude feature (deviation 0 scales by 1)."""

    mean: dict[str, float]
    scale: dict[str, float]
    rows: int = 0

    def columns(self, df_cols: dict[str, Column]) -> dict[str, Column]:
        return {
            name: ((col.cast("double") - F.lit(self.mean[name])) / F.lit(self.scale[name])).alias(name)
            for name, col in df_cols.items()
        }


def scaler_table(train_features: DataFrame, features: list[str] = MAGNITUDE_FEATURES) -> DataFrame:
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"{f}__mean"), F.stddev_pop(F.col(f).cast("double")).alias(f"{f}__std")]
    wide = train_features.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = F.array(*[
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"{f}__mean").alias("mean"),
            F.when(F.col(f"{f}__std") == 0, F.lit(1.0)).otherwise(F.col(f"{f}__std")).alias("scale"),
        )
        for f in features
    ])
    return wide.select(F.inline(entries), "rows")


def fit_scaler(train_features: DataFrame, features: list[str] = MAGNITUDE_FEATURES) -> Scaler:
    rows = scaler_table(train_features, features).collect()
    return Scaler({r["feature"]: r["mean"] for r in rows}, {r["feature"]: r["scale"] for r in rows},
                  int(rows[0]["rows"]) if rows else 0)


def standardize(df: DataFrame, scaler: Scaler, keep: list[str]) -> DataFrame:
    """Standardised magnitude features with frozen statistics; other columns untouched."""
    scaled = scaler.columns({f: F.col(f) for f in scaler.mean})
    return df.select(*keep, *scaled.values())


@dataclass
class FeatureSpec:
    """Fitted preprocessing: vocabularies, scaler and the model's feature order."""

    vocabulary: Vocabulary
    scaler: Scaler
    feature_order: list[str] = field(default_factory=list)

    @staticmethod
    def build(vocab: Vocabulary, scaler: Scaler) -> FeatureSpec:
        order = TEXT_FEATURES + TIME_FEATURES + vocab.feature_names + ["author_prior_count"]
        return FeatureSpec(vocab, scaler, order)

    def to_json(self) -> str:
        return json.dumps(
            {"vocabulary": asdict(self.vocabulary), "scaler": asdict(self.scaler), "feature_order": self.feature_order},
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> FeatureSpec:
        d = json.loads(text)
        return FeatureSpec(Vocabulary(**d["vocabulary"]), Scaler(**d["scaler"]), d["feature_order"])


def raw_feature_columns() -> dict[str, Column]:
    """Unscaled text and time features from title, body and created_at columns, by the training rules."""
    return {**text_feature_columns(F.col("title"), F.col("body"), TRAINING), **time_feature_columns(F.col("created_at"))}


def raw_feature_frame(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus unscaled text and UTC time features (text columns dropped)."""
    cols = raw_feature_columns()
    return rows.select(*keep, *[c.alias(n) for n, c in cols.items()])


def model_columns(spec: FeatureSpec, raw: dict[str, Column]) -> list[Column]:
    """Model inputs in ``spec.feature_order`` from unscaled feature expressions.

    ``raw`` maps each text, time and history feature name to an expression;
    one-hot codes come from the repo and author_association columns.
    """
    cols = dict(raw)
    cols.update(one_hot_columns(spec.vocabulary, F.col("repo"), F.col("author_association")))
    scaled = spec.scaler.columns({f: cols[f] for f in spec.scaler.mean})
    return [
        (scaled[name] if name in scaled else cols[name]).cast("double").alias(name) for name in spec.feature_order
    ]


def assemble_from_raw(df: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """Model-ready rows from a frame that already holds the unscaled feature columns."""
    names = TEXT_FEATURES + TIME_FEATURES + ["author_prior_count"]
    return df.select(*keep, *model_columns(spec, {n: F.col(n) for n in names}))
