"""A small feed-forward classifier trained data-parallel on Spark.

Architecture: d -> 64 -> 32 -> 1 with ReLU and dropout after each hidden layer;
the loss is the class-weighted (and optionally row-weighted) logistic loss
``w * (pos_weight * y * softplus(-z) + (1 - y) * softplus(z))`` averaged over
rows; the optimiser is Adam.

Training rows are hashed into a number of shards that depends neither on the
row count nor on input partitioning, and each shard is one task. Each epoch is
one Spark job: every shard starts from the broadcast parameters (and Adam
moments), reads its rows block by block, runs seeded shuffled mini-batch Adam
in NumPy, and returns its state; the states are summed weighted by row count
in a tree aggregation on the executors and the driver divides once
(federated averaging, McMahan et al. 2017). The same job computes the
validation loss of the incoming parameters, so early stopping costs no extra
pass. The shards share the mini-batch size, so an epoch has as many steps as
on a single machine. Only one parameter vector per epoch reaches the driver. The best epoch
(strictly lowest validation loss) is kept.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closecast.functions.rules import seeded_hash

HIDDEN = (64, 32)
DROPOUT = 0.3
LEARNING_RATE = 1e-3
BATCH_SIZE = 256
MAX_EPOCHS = 100
PATIENCE = 10
SHARDS = 8
BETA1, BETA2, ADAM_EPS = 0.9, 0.999, 1e-8


def init_params(d: int, seed: int, hidden=HIDDEN) -> list[np.ndarray]:
    """He-uniform style initialisation, reproducible from the seed."""
    rng = np.random.default_rng(seed)
    sizes = [d, *hidden, 1]
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / math.sqrt(fan_in)
        params.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)))
        params.append(rng.uniform(-bound, bound, size=(fan_out,)))
    return params


def _flatten(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def _unflatten(flat: np.ndarray, shapes: list[tuple]) -> list[np.ndarray]:
    out, i = [], 0
    for s in shapes:
        n = int(np.prod(s))
        out.append(flat[i:i + n].reshape(s))
        i += n
    return out


def forward(params: list[np.ndarray], x: np.ndarray, rng=None, dropout: float = 0.0):
    """Logits, plus the cache needed for backpropagation when training."""
    h = x
    cache = []
    n_layers = len(params) // 2
    for li in range(n_layers):
        w, b = params[2 * li], params[2 * li + 1]
        z = h @ w
        z += b
        if li < n_layers - 1:
            a = np.maximum(z, 0.0)
            mask = None
            if rng is not None and dropout > 0:
                mask = (rng.random(a.shape) >= dropout) * (1.0 / (1.0 - dropout))
                a *= mask
            cache.append((h, z, mask))
            h = a
        else:
            cache.append((h, z, None))
            h = z
    return h[:, 0], cache


def softplus(z: np.ndarray) -> np.ndarray:
    return np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z)))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def loss_terms(z: np.ndarray, y: np.ndarray, w: np.ndarray, pos_weight: float) -> np.ndarray:
    return w * (pos_weight * y * softplus(-z) + (1 - y) * softplus(z))


def gradients(params, cache, z, y, w, pos_weight, out=None):
    """Gradients of the mean weighted loss over the batch, written to the arrays ``out`` if given."""
    n = len(y)
    s = sigmoid(z)
    dz = w * (pos_weight * y * (s - 1.0) + (1 - y) * s) / n
    grads = out or [np.empty_like(p) for p in params]
    delta = dz[:, None]
    n_layers = len(params) // 2
    for li in reversed(range(n_layers)):
        h_in, z_pre, mask = cache[li]
        np.matmul(h_in.T, delta, out=grads[2 * li])
        np.add.reduce(delta, axis=0, out=grads[2 * li + 1])
        if li > 0:
            back = delta @ params[2 * li].T
            prev_h, prev_z, prev_mask = cache[li - 1]
            if prev_mask is not None:
                back *= prev_mask
            back *= prev_z > 0
            delta = back
    return grads


@dataclass
class NetworkState:
    """Parameters and Adam moments, flattened, with the layer shapes."""

    shapes: list[tuple]
    params: np.ndarray
    m: np.ndarray
    v: np.ndarray
    step: int = 0

    @staticmethod
    def fresh(d: int, seed: int) -> NetworkState:
        p = init_params(d, seed)
        flat = _flatten(p)
        return NetworkState([a.shape for a in p], flat, np.zeros_like(flat), np.zeros_like(flat), 0)

    def arrays(self) -> list[np.ndarray]:
        return _unflatten(self.params, self.shapes)


def _pack(features: list[str]):
    """Turns the rows of a shard into blocks: the arrays of an Arrow batch, as bytes, in one row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x, y, w = pdf[features].to_numpy(dtype=np.float64), pdf["_label"].to_numpy(np.float64), pdf["_weight"].to_numpy(np.float64)
            val = pdf["_is_val"].to_numpy(dtype=bool)
            arrays = {"x": x[~val], "y": y[~val], "weight": w[~val], "val_x": x[val], "val_y": y[val]}
            yield pd.DataFrame({"_shard": pdf["_shard"].iloc[:1].to_numpy()} | {name: [a.tobytes()] for name, a in arrays.items()})

    return run


BLOCK_SCHEMA = "_shard int, x binary, y binary, weight binary, val_x binary, val_y binary"


def _val_loss(params: list[np.ndarray], x: np.ndarray, y: np.ndarray, pos_weight: float) -> float:
    """Summed validation loss of the given parameters (class weight only, dropout off)."""
    z, _ = forward(params, x)
    return float(loss_terms(z, y, np.ones(len(y)), pos_weight).sum())


def _train_epoch(flat, m, v, step, shapes, x, y, w, pos_weight, seed, lr, batch_size, dropout):
    """Seeded shuffled mini-batch Adam, once over a block of training rows.

    A step handles few rows, so allocating its arrays would cost more than the arithmetic: parameters, moments and gradients
    are updated in place, and the layers are views of them.
    """
    flat, m, v = flat.copy(), m.copy(), v.copy()
    n = len(y)
    if n:
        rng = np.random.default_rng(seed)
        order = rng.permutation(n)
        x, y, w = x[order], y[order], w[order]
        g, change, size = np.empty_like(flat), np.empty_like(flat), np.empty_like(flat)
        params, grads = _unflatten(flat, shapes), _unflatten(g, shapes)
        for start in range(0, n, batch_size):
            part = slice(start, start + batch_size)
            z, cache = forward(params, x[part], rng=rng, dropout=dropout)
            gradients(params, cache, z, y[part], w[part], pos_weight, out=grads)
            step += 1
            m *= BETA1
            m += np.multiply(g, 1 - BETA1, out=change)
            np.multiply(g, 1 - BETA2, out=size)
            size *= g
            v *= BETA2
            v += size
            np.divide(m, 1 - BETA1 ** step, out=change)
            change *= lr
            np.divide(v, 1 - BETA2 ** step, out=size)
            np.sqrt(size, out=size)
            size += ADAM_EPS
            change /= size
            flat -= change
    return flat, m, v, step


def _epoch_fn(state: NetworkState, pos_weight: float, seed: int, epoch: int, lr: float, batch_size: int, dropout: float):
    shapes, d = state.shapes, state.shapes[0][0]

    def run(blocks: Iterator[Row]) -> Iterator[tuple]:
        """The state after one pass over a shard, weighted by its training rows, and the loss of the incoming parameters."""
        flat, m, v, step = state.params, state.m, state.v, state.step
        rows, val_sum, val_n = 0, 0.0, 0
        for number, block in enumerate(blocks):
            y, w, val_y = (np.frombuffer(block[name], dtype=np.float64) for name in ("y", "weight", "val_y"))
            x, val_x = (np.frombuffer(block[name], dtype=np.float64).reshape(-1, d) for name in ("x", "val_x"))
            if len(val_y):
                val_sum, val_n = val_sum + _val_loss(state.arrays(), val_x, val_y, pos_weight), val_n + len(val_y)
            rows += len(y)
            flat, m, v, step = _train_epoch(flat, m, v, step, shapes, x, y, w, pos_weight,
                                            [seed, epoch, block["_shard"], number], lr, batch_size, dropout)
        yield rows, step - state.step, val_sum, val_n, flat * rows, m * rows, v * rows

    return run


def _add_states(a: tuple, b: tuple) -> tuple:
    return (a[0] + b[0], max(a[1], b[1]), a[2] + b[2], a[3] + b[3], a[4] + b[4], a[5] + b[5], a[6] + b[6])


@dataclass
class FitResult:
    state: NetworkState
    best_epoch: int
    val_losses: list[float] = field(default_factory=list)


def prepare_shards(train: DataFrame, val: DataFrame, features: list[str], label: str, weight: Column,
                   seed: int, shards: int = SHARDS) -> DataFrame:
    """Training and validation rows hashed into shards, one partition per shard in a seeded order, materialised.

    Every epoch reads them, so they are written as blocks of arrays that need no conversion.
    """
    key = [F.col("repo"), F.col("issue_id")]
    cols = [*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_label")]
    cols.append(seeded_hash(seed, "order", *key).alias("_order"))
    tr = train.select(*cols, weight.cast("double").alias("_weight"), F.lit(False).alias("_is_val"),
                      F.pmod(seeded_hash(seed, "shard", *key), F.lit(shards)).cast("int").alias("_shard"))
    va = val.select(*cols, F.lit(1.0).alias("_weight"), F.lit(True).alias("_is_val"),
                    F.pmod(seeded_hash(seed, "shard", *key), F.lit(shards)).cast("int").alias("_shard"))
    placed = tr.unionByName(va).repartitionById(shards, "_shard").sortWithinPartitions("_order")
    return placed.mapInPandas(_pack(features), BLOCK_SCHEMA).checkpoint(eager=True)


def fit(data: DataFrame, features: list[str], pos_weight: float, seed: int, max_epochs: int = MAX_EPOCHS,
        patience: int = PATIENCE, lr: float = LEARNING_RATE, batch_size: int = BATCH_SIZE,
        dropout: float = DROPOUT) -> FitResult:
    """Trains on prepared shards; returns the state of the epoch with the lowest validation loss."""
    state = NetworkState.fresh(len(features), seed)
    blocks = data.rdd
    shard_batch = max(1, batch_size // blocks.getNumPartitions())
    best_loss, best_epoch, best_state = math.inf, 0, state
    since = 0
    losses: list[float] = []
    for epoch in range(1, max_epochs + 2):
        shard_states = blocks.mapPartitions(_epoch_fn(state, pos_weight, seed, epoch, lr, shard_batch, dropout))
        # Sum row-weighted states in a tree on the executors; the driver receives one partial sum.
        zero = (0, 0, 0.0, 0, np.zeros_like(state.params), np.zeros_like(state.params), np.zeros_like(state.params))
        rows, steps, val_sum, val_n, p_sum, m_sum, v_sum = shard_states.treeAggregate(zero, _add_states, _add_states, depth=2)
        # the validation loss returned now belongs to the parameters that entered this epoch
        if epoch > 1:
            loss = val_sum / val_n if val_n else math.inf
            losses.append(loss)
            if loss < best_loss:
                best_loss, best_epoch, best_state, since = loss, epoch - 1, state, 0
            else:
                since += 1
            if since >= patience or epoch == max_epochs + 1:
                break
        if rows == 0:
            break
        state = NetworkState(state.shapes, p_sum / rows, m_sum / rows, v_sum / rows, state.step + steps)
    return FitResult(best_state, best_epoch, losses)


def state_to_json(state: NetworkState) -> str:
    return json.dumps({"shapes": [list(s) for s in state.shapes], "params": state.params.tolist()})


def state_from_json(text: str) -> NetworkState:
    d = json.loads(text)
    flat = np.asarray(d["params"], dtype=np.float64)
    return NetworkState([tuple(s) for s in d["shapes"]], flat, np.zeros_like(flat), np.zeros_like(flat), 0)


def probability_column(state: NetworkState, features: list[str]) -> Column:
    """Forward pass (dropout off) and sigmoid as an Arrow-batched pandas UDF over the feature columns."""
    params = state.arrays()

    @F.pandas_udf(T.DoubleType())
    def predict(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
        z, _ = forward(params, x)
        return pd.Series(sigmoid(z))

    return predict(*[F.col(f).cast("double") for f in features])
