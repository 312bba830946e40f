"""Why a request is scored as it is: the features that move its probability most."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.models import network
from closecast.models.bundle import Bundle

# Category columns count as one feature each.
GROUPS = {"repo_": "repo", "aa_": "author_association"}


def feature_groups(order: list[str]) -> dict[str, list[int]]:
    """The columns of each feature, by name."""
    groups: dict[str, list[int]] = {}
    for i, column in enumerate(order):
        name = next((feature for prefix, feature in GROUPS.items() if column.startswith(prefix)), column)
        groups.setdefault(name, []).append(i)
    return groups


def feature_means(matrix: DataFrame, order: list[str]) -> list[float]:
    """Mean of every model input over the fitting rows."""
    fitting = matrix.where(F.col("split").isin("train", "validation"))
    return list(fitting.agg(*[F.avg(F.col(f"`{c}`")) for c in order]).collect()[0])


def explain(inputs: DataFrame, bundle: Bundle, means: list[float], keep: list[str], top: int = 3) -> DataFrame:
    """The ``top`` features per row, by how much the probability changes when a feature takes its mean.

    ``effect`` is the row's probability less the one with the mean; equal sizes are ordered by name.
    """
    groups = feature_groups(bundle.spec.feature_order)
    params = bundle.state.arrays()

    @F.pandas_udf("array<double>")
    def probabilities(*columns: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=np.float64) for c in columns])
        found = [network.sigmoid(network.forward(params, x)[0])]
        for places in groups.values():
            changed = x.copy()
            changed[:, places] = np.take(means, places)
            found.append(network.sigmoid(network.forward(params, changed)[0]))
        return pd.Series(list(np.column_stack(found)))

    scored = inputs.select(*keep, probabilities(*[F.col(f"`{c}`").cast("double") for c in bundle.spec.feature_order]).alias("p"))
    p = F.col("p")[0]
    effects = F.array(*[F.struct(-F.abs(p - F.col("p")[i]), F.lit(name).alias("feature"), (p - F.col("p")[i]).alias("effect"))
                        for i, name in enumerate(groups, 1)])
    ranked = scored.select(*keep, p.alias("probability"), F.posexplode(F.slice(F.array_sort(effects), 1, top)).alias("rank", "one"))
    return ranked.select(*keep, (F.col("rank") + 1).cast("int").alias("rank"), "one.feature", "one.effect", "probability")
