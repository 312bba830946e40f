"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns words into symbols: insult, threat, target, negation, reported speech. Small
transducers then rewrite the symbols of a clause, one for each of these ideas: an insult
after a negation becomes a negated one, one near a target a directed one, and so on. They are
composed into a single transducer that reads a text once. A document is scored by how many
of its clauses hold each kind of match, so a word alone decides nothing.

The words and stems of the insult lexicon and the weights of the kinds are learned from labelled
documents, of which a bounded sample is used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.session import saved

OTHER, END, TARGET, NEGATION, REPORT, INSULT, THREAT = range(7)
NEGATED, REPORTED, DIRECTED_INSULT, DIRECTED_THREAT = range(7, 11)
N_SYMBOLS = 11
# What a match of each kind weighs before anything is learned, and the score of a text without matches.
# A directed insult or threat counts as an insult or threat as well.
KINDS = {INSULT: 1.5, THREAT: 1.5, NEGATED: 0.2, REPORTED: 0.5, DIRECTED_INSULT: 1.0, DIRECTED_THREAT: 1.5}
DIRECTED = {DIRECTED_INSULT: INSULT, DIRECTED_THREAT: THREAT}
BASE_WEIGHT = -3.0

# Common words by symbol, in English, German, French and Spanish.
WORDS = {
    TARGET: "you your you're he she they them people du dich dir ihr euch sie er tu te toi vous il elle ils tú ti usted "
            "ustedes él ella ellos",
    NEGATION: "not no never isn't aren't don't nicht kein keine nie pas jamais aucun no nunca jamás tampoco",
    REPORT: "said says called quoted wrote claimed sagte sagt schrieb dit disait écrit dijo dice escribió",
    INSULT: "idiot moron stupid dumb fool idiota estúpido imbécile idiote dummkopf",
    THREAT: "kill hurt destroy murder töten umbringen tuer frapper matar golpear",
}
TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;:\n]")
STEM_CHARS = range(4, 9)

TRAINING_ROWS = 12_000
# A unit joins the lexicon if enough toxic documents hold it (a number and a share of them), and hardly any clean ones.
# Since each unit needs that share, the lexicon has at most 1 / MIN_REACH times the units of an average toxic document.
MIN_DOCUMENTS = 5
MIN_REACH = 0.01
MIN_SHARE = 0.9
LEAST_WORD = r"array_min(transform(filter(split(lower(text), '[^\\p{L}]+'), w -> length(w) >= 8), w -> xxhash64(w)))"

Rules = dict[tuple[int, int], tuple[int, int]]


def _countdown(reach: int, trigger: int, rewrites: dict[int, int]) -> Rules:
    """A transducer that rewrites symbols up to ``reach`` words after a trigger in the same clause."""
    rules = {}
    for state in range(reach + 1):
        for symbol in range(N_SYMBOLS):
            rules[state, symbol] = (max(state - 1, 0), rewrites.get(symbol, symbol) if state else symbol)
        rules[state, END] = (0, END)
        rules[state, trigger] = (reach, rewrites.get(trigger, trigger) if state else trigger)
    return rules


GRAMMAR = [
    _countdown(3, NEGATION, {INSULT: NEGATED, THREAT: NEGATED}),
    _countdown(12, REPORT, {INSULT: REPORTED, THREAT: REPORTED}),
    _countdown(4, TARGET, {INSULT: DIRECTED_INSULT, THREAT: DIRECTED_THREAT}),
    _countdown(4, THREAT, {TARGET: DIRECTED_THREAT}),
    _countdown(4, INSULT, {TARGET: DIRECTED_INSULT}),
]


def compose(*transducers: Rules) -> list[list[tuple[int, int]]]:
    """One transducer that feeds each symbol through all of them in turn: next state and output by state and symbol."""
    states, table = {(0,) * len(transducers): 0}, []
    for state in (queue := [(0,) * len(transducers)]):
        row = []
        for symbol in range(N_SYMBOLS):
            following = []
            for rules, own in zip(transducers, state):
                new, symbol = rules[own, symbol]
                following.append(new)
            following = tuple(following)
            if following not in states:
                states[following] = len(states)
                queue.append(following)
            row.append((states[following], symbol))
        table.append(row)
    return table


class Symbols(dict):
    """Symbol of every word seen; insults are found by whole word or by stem."""

    def __init__(self, insults: set[str], stems: set[str]):
        super().__init__({w: s for s, words in WORDS.items() for w in words.split()})
        self.update(dict.fromkeys(insults, INSULT))
        self.update(dict.fromkeys(".!?;:\n", END))
        self.stems, self.known = stems, len(self)

    def __missing__(self, word: str) -> int:
        if len(self) > self.known + 500_000:
            for extra in list(self)[self.known :]:
                del self[extra]
        symbol = INSULT if any(word[:n] in self.stems for n in STEM_CHARS if len(word) >= n) else OTHER
        self[word] = symbol
        return symbol


@dataclass
class ToxicityModel:
    """Learned insults and the weight of each kind of clause."""

    insults: set[str] = field(default_factory=set)
    stems: set[str] = field(default_factory=set)
    weights: np.ndarray = field(default_factory=lambda: np.array([BASE_WEIGHT, *KINDS.values()]))

    def __post_init__(self):
        self.symbols, self.table = None, None

    def clauses(self, text: str | None) -> np.ndarray:
        """Number of clauses that hold a match, by kind."""
        if self.symbols is None:
            self.symbols, self.table = Symbols(self.insults, self.stems), compose(*GRAMMAR)
        symbols = list(map(self.symbols.__getitem__, TOKEN.findall((text or "").lower())))
        found: Counter = Counter()
        if INSULT in symbols or THREAT in symbols:
            state, in_clause, table = 0, set(), self.table
            for symbol in [*symbols, END]:
                state, out = table[state][symbol]
                if out >= INSULT:
                    in_clause |= {out, DIRECTED.get(out, out)}
                elif out == END and in_clause:
                    found.update(in_clause)
                    in_clause = set()
        return np.array([found[k] for k in KINDS], np.float64)

    def scores(self, clauses: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features(clauses) @ self.weights)))


def features(clauses: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(clauses)), np.log2(1 + clauses)])


def fit_weights(clauses: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic weights that stay near the grammar's own where the data say little (Newton's method)."""
    x, prior = features(clauses), np.array([BASE_WEIGHT, *KINDS.values()])
    weights = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ weights)))
        curve = x.T * (p * (1 - p)) @ x + np.eye(len(prior))
        weights -= np.linalg.solve(curve, x.T @ (p - toxic) + weights - prior)
    return weights


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of a batch each word and each stem (ending in *) occurs."""
    for batch in batches:
        seen = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {w for w in TOKEN.findall((text or "").lower()) if len(w) > 2}
            stems = {w[:n] + "*" for w in words for n in STEM_CHARS if len(w) >= n}
            seen[toxic].update(words | stems)
        units = list(seen[0].keys() | seen[1].keys())
        clean, toxic = ([seen[i][u] for u in units] for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(units, pa.string()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())],
            ["unit", "toxic", "clean"],
        )


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from at most ``training_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; rows with null in either are left out). Repeated rows count as
    often as they come for the weights, and once for the lexicon. Without labelled documents the grammar's own words
    and weights remain.
    """
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int")).where("doc_id is not null and toxic in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    sample = saved(docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id"), "toxicity")
    # The lexicon counts near copies of a document once: nearly all of them share the least hash of their long words.
    apart = saved(sample.withColumn("copies", F.coalesce(F.expr(LEAST_WORD), F.xxhash64("text")))
                  .dropDuplicates(["copies"]), "toxicity-lexicon")
    n_toxic = apart.where("toxic = 1").count()
    lexicon = (
        apart.mapInArrow(_units, "unit string, toxic long, clean long")
        .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= max(MIN_DOCUMENTS, MIN_REACH * n_toxic)) & (F.col("toxic") >= MIN_SHARE * (F.col("toxic") + F.col("clean"))))
    )
    units = [r["unit"] for r in lexicon.select("unit").collect()]
    model = ToxicityModel({u for u in units if u[-1] != "*"}, {u[:-1] for u in units if u[-1] == "*"})
    rows = sample.select(clause_counts(model).alias("clauses"), "toxic").collect()
    if rows:
        clauses = np.array([r["clauses"] for r in rows])
        model.weights = fit_weights(clauses, np.array([r["toxic"] for r in rows]))
    return model


def clause_counts(model: ToxicityModel, text: str = "text") -> Column:
    """Matched clauses of each kind, as an array of doubles."""

    @F.arrow_udf("array<double>")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([model.clauses(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return count(F.col(text).cast("string"))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Probability from 0 to 1 that a text is toxic; a null or empty text has that of a text without matches."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        clauses = np.array([model.clauses(t.as_py()) for t in texts]).reshape(-1, len(KINDS))
        return pa.array(model.scores(clauses), pa.float64())

    return score(F.col(text).cast("string"))
