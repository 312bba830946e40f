"""Language of a text: whole words first, shorter and shorter character n-grams for words never seen.

Every known word votes with its log frequency in each language. A word that is not in the tables is
looked up by its character n-grams of the greatest length of which any is known, at a discount for
each step down. The tables come from a bounded sample of labelled documents, drawn for each language by itself,
so that a rare one is learned as well as a frequent one.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.session import saved

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
# What a word's vote counts when it is found as a whole (0) or else only by n-grams of each length, in the order of the search.
DISCOUNT = {0: 1.0, 4: 0.5, 3: 0.35, 2: 0.2, 1: 0.1}
# Distinct texts of each language that are learned from.
TRAINING_TEXTS = 1_000
# Parts in which the texts of a language are ranked before the first ones of all parts are, so that no task ranks a whole language.
SLICES = 256
# Entries of each kind that the tables keep for each language, its most frequent ones first.
TABLE_ENTRIES = 5_000
# Words whose votes a worker remembers, and words of a text that are looked up at a time.
REMEMBERED_WORDS = 1_000_000
WORDS_AT_A_TIME = 50_000
SMOOTHING = 0.5
# Votes of a text's words are not independent; beyond this many they no longer make the score surer.
SURE_WORDS = 20


def _words(text: str) -> list[str]:
    """The text's words in lower case, in no particular order."""
    parts = text.lower().split()
    return [*filter(str.isalpha, parts), *WORD.findall(" ".join(filterfalse(str.isalpha, parts)))]


def _grams(word: str, n: int) -> list[str]:
    """The word's n-grams; for 0 the word itself."""
    if n == 0:
        return [word]
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words (kind 0) and n-grams (kind n) by language in a batch."""
    for batch in batches:
        words = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            words[lang].update(_words(text or ""))
        found: Counter = Counter()
        for lang, counts in words.items():
            for word, times in counts.items():
                for n in DISCOUNT:
                    for gram in _grams(word, n):
                        found[lang, n, gram] += times
        lang, kind, entry = zip(*found) if found else ((), (), ())
        columns = [pa.array(lang, pa.string()), pa.array(kind, pa.int32()), pa.array(entry, pa.string()),
                   pa.array(found.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "kind", "entry", "times"])


@dataclass
class LanguageModel:
    """Votes for each language (log frequencies less their mean over the languages) by word and by n-gram."""

    languages: list[str]
    tables: dict[int, dict[str, np.ndarray]]

    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self):
        self.rows = {n: {entry: i for i, entry in enumerate(table, 1)} for n, table in self.tables.items()}
        self.votes = {n: np.array(list(table.values())) for n, table in self.tables.items()}

    def votes_for(self, words: list[str]) -> np.ndarray:
        """One row for each word: the mean vote of its known entries of the first kind that has any, or zeros."""
        votes = np.zeros((len(words), len(self.languages)))
        left = np.arange(len(words))
        for n, discount in DISCOUNT.items():
            row_of = self.rows[n]
            known = [tuple(filter(None, map(row_of.get, _grams(words[i], n)))) for i in left]
            sizes = np.fromiter(map(len, known), np.int64, len(known))
            found = sizes > 0
            if found.any():
                starts = (np.cumsum(sizes) - sizes)[found]
                sums = np.add.reduceat(self.votes[n][np.fromiter(chain.from_iterable(known), np.int64) - 1], starts)
                votes[left[found]] = sums * (discount / sizes[found])[:, None]
            left = left[~found]
        return votes


class Predictor(dict):
    """Row of every word seen in a matrix of votes; ``unfilled`` holds the latest words, whose votes aren't there yet."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.votes = model, np.zeros((REMEMBERED_WORDS, len(model.languages)))
        self.unfilled: list[str] = []

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.unfilled.append(word)
        return row

    def total(self, words: list[str]) -> np.ndarray:
        """Sum of the votes of at most ``WORDS_AT_A_TIME`` words."""
        if len(self) + len(words) > REMEMBERED_WORDS:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.unfilled:
            self.votes[len(self) - len(self.unfilled) : len(self)] = self.model.votes_for(self.unfilled)
            self.unfilled.clear()
        return self.votes.take(rows, axis=0).sum(axis=0)

    def predict(self, text: str | None) -> tuple[str, float]:
        words = _words(text) if text else []
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        total = sum(self.total(words[at : at + WORDS_AT_A_TIME]) for at in range(0, len(words), WORDS_AT_A_TIME))
        chances = np.exp((total - total.max()) * min(1.0, SURE_WORDS / len(words)))
        best = int(np.argmax(total))
        return self.model.languages[best], float(chances[best] / chances.sum())


@lru_cache(maxsize=1)
def _predictor(name: str) -> list[Predictor]:
    """Holds the predictor of the named model; later tasks in the same Python worker go on with it."""
    return []


def predictor(model: LanguageModel) -> Predictor:
    held = _predictor(model.name)
    if not held:
        held.append(Predictor(model))
    return held[0]


def fit_language(
    labelled: DataFrame, training_texts: int = TRAINING_TEXTS, table_entries: int = TABLE_ENTRIES
) -> LanguageModel:
    """Learns from at most ``training_texts`` texts of each language, chosen by a hash of the text.

    Needs ``text`` and ``lang``; rows with null in either are left out. Repeated rows count once. Of equally frequent
    entries at the bound of ``table_entries``, those first in binary order stay.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where(
        "lang is not null and text is not null"
    )
    firsts = rows.select("lang", F.xxhash64("text").alias("order")).distinct().withColumn("slice", F.pmod("order", F.lit(SLICES)))
    for group in (["lang", "slice"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("order"))
        firsts = firsts.withColumn("place", place).where(F.col("place") <= training_texts)
    last = firsts.groupBy("lang").agg(F.max("order").alias("last"))
    # One row per language, as in the model itself.
    chosen = rows.join(F.broadcast(last), "lang").where(F.xxhash64("text") <= F.col("last"))
    sample = saved(chosen.select("text", "lang").distinct(), "language")
    counts = saved(
        sample.repartition("text").mapInArrow(_count_entries, "lang string, kind int, entry string, times long")
        .groupBy("kind", "entry", "lang").agg(F.sum("times").alias("times")),
        "language-counts",
    )
    totals: dict[int, Counter] = defaultdict(Counter)
    for r in counts.groupBy("kind", "lang").agg(F.sum("times").alias("n")).collect():
        totals[r["kind"]][r["lang"]] = r["n"]
    languages, tables = sorted({lang for t in totals.values() for lang in t}), {n: {} for n in DISCOUNT}
    place = F.row_number().over(Window.partitionBy("kind", "lang").orderBy(F.desc("times"), "entry"))
    kept = counts.withColumn("place", place).where(F.col("place") <= table_entries).select("kind", "entry").distinct()
    frequent = counts.join(kept, ["kind", "entry"]).groupBy("kind", "entry").agg(
        F.sum("times").alias("n"), F.map_from_entries(F.collect_list(F.struct("lang", "times"))).alias("times")
    ).where("n > 1")
    of_language = {n: np.array([totals[n][lang] for lang in languages], np.float64) + 1 for n in tables}
    for r in frequent.collect():
        times = np.array([r["times"].get(lang, 0) for lang in languages])
        votes = np.log((times + SMOOTHING) / of_language[r["kind"]])
        tables[r["kind"]][r["entry"]] = votes - votes.mean()
    return LanguageModel(languages, tables)


def detected_language(model: LanguageModel, text: str = "text") -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1); a null text or one without letters is ``und`` with score 0.

    Every row gets its own result; of equally likely languages the first in alphabetical order is taken.
    """

    @F.arrow_udf("lang string, score double")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = predictor(model)
        for texts in batches:
            yield as_struct([own.predict(t.as_py()) for t in texts])

    def as_struct(found: list[tuple[str, float]]) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang", "score"],
        )

    # Marked so that Spark doesn't run it once for each field of its result.
    return detect.asNondeterministic()(F.col(text).cast("string"))
