"""Spelling variants in a vocabulary, by composing automata.

The vocabulary's minimal acceptor, a transducer that makes one edit and the acceptor again accept exactly the
pairs of words that differ by one edit. The composed machine is never built as a whole: words that differ by one
edit share their first half or the rest, so each task takes the words that one shared half leads to as an initial
state of its own, and lists the pairs that are accepted from there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.shards import deal, whole_shards
from closecast.session import saved

# More words than this behind one shared half are dealt to several tasks.
PART_WORDS = 20_000
PAIRS = "word string, near string, near_n long"


class Acceptor:
    """The minimal automaton of a sorted list of distinct words; ``states`` holds (is final, {character: state})."""

    def __init__(self, words: list[str]):
        known: dict[tuple, int] = {}
        path, previous = [[False, {}]], ""

        def close(depth: int) -> int:
            state = 0
            while len(path) > depth:
                final, arcs = path.pop()
                state = known.setdefault((final, tuple(arcs.items())), len(known))
                if path:
                    path[-1][1][previous[len(path) - 1]] = state
            return state

        for word in words:
            shared = len(commonprefix([previous, word]))
            close(shared + 1)
            path += [[False, {}] for _ in word[shared:]]
            path[-1][0], previous = True, word
        self.start = close(0)
        self.states = [(final, dict(arcs)) for final, arcs in known]

    def common(self, one: int, other: int) -> Iterator[str]:
        """The endings accepted from both states."""
        stack = [(one, other, "")]
        while stack:
            one, other, text = stack.pop()
            (one_final, one_arcs), (other_final, other_arcs) = self.states[one], self.states[other]
            if one_final and other_final:
                yield text
            stack += [(to, other_arcs[c], text + c) for c, to in one_arcs.items() if c in other_arcs]

    def edits(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings accepted from ``state`` whose one edit is made here: a replaced or an inserted character."""
        arcs = list(self.states[state][1].items())
        pairs = []
        for i, (c, to) in enumerate(arcs):
            for d, other in arcs[i + 1 :]:
                pairs += [(c + rest, d + rest) for rest in self.common(to, other)]
            # a character put into a run of its like is taken as the last of the run, so no pair comes twice
            pairs += [(rest, c + rest) for rest in self.common(state, to) if not rest.startswith(c)]
        return pairs

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words that differ by one edit, each once."""
        edits: dict[int, list] = {}
        stack = [(self.start, "")]
        while stack:
            state, text = stack.pop()
            if state not in edits:
                edits[state] = self.edits(state)
            yield from ((text + a, text + b) for a, b in edits[state])
            stack += [(to, text + c) for c, to in self.states[state][1].items()]


def _by_half(vocabulary: DataFrame, min_chars: int) -> DataFrame:
    """Each word under the halves that a near word can share with it.

    For a pair whose shorter word has ``chars`` characters, the first ``chars // 2`` are equal or the last of the others are.
    """
    length = F.char_length("word")
    halves = []
    for chars in (length, length - 1):
        first = F.floor(chars / 2).cast("int")
        halves.append(F.struct(chars.alias("chars"), F.lit(True).alias("at_start"), F.substring("word", F.lit(1), first).alias("half")))
        halves.append(F.struct(chars.alias("chars"), F.lit(False).alias("at_start"), F.right("word", chars - first).alias("half")))
    return (
        vocabulary.select("word", "n", F.inline(F.array(*halves)))
        .where(F.col("chars") >= min_chars)
        .withColumn("shard", F.xxhash64("chars", "at_start", "half"))
    )


def _near_in_group(chars: int, at_start: bool, half: str, words: dict[str, tuple], mixed: bool) -> Iterator[tuple[str, str]]:
    """The near pairs that belong to one shared half."""
    cut = len(half)
    rests = sorted(word[cut:] if at_start else word[: len(word) - cut] for word in words)
    first = chars // 2
    for a, b in Acceptor(rests).near_pairs():
        one, other = (half + a, half + b) if at_start else (a + half, b + half)
        if min(len(one), len(other)) != chars or not at_start and one[:first] == other[:first]:
            continue  # found from another half
        if not mixed or words[one][1] != words[other][1]:
            yield one, other


def near_words(vocabulary: DataFrame, min_chars: int, part_words: int = PART_WORDS) -> DataFrame:
    """(word, near, near_n) for all pairs of distinct words (columns ``word`` and ``n``) one edit apart, both ways round."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_shards(batches):
            groups: dict[tuple, dict[str, tuple]] = defaultdict(dict)
            names = ("shard", "chars", "at_start", "half", "mixed", "word", "n", "part")
            for shard, chars, at_start, half, mixed, word, n, part in zip(*(table.column(name).to_pylist() for name in names)):
                groups[shard, chars, at_start, half, mixed][word] = n, part
            found: list[tuple] = []
            for (_, *group, mixed), words in groups.items():
                if len(words) > 1:
                    for one, other in _near_in_group(*group, words, mixed):
                        found += [(one, other, words[other][0]), (other, one, words[one][0])]
            if found:
                word, near, near_n = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(near_n, pa.int64())],
                    ["word", "near", "near_n"],
                )

    return deal(_by_half(vocabulary, min_chars), "word", part_words).mapInArrow(pairs, PAIRS)


def _ends(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends; every round doubles the steps taken."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if stepped.where("next is not null").isEmpty():
            return stepped.drop("next")
        reached = stepped.drop("next")


def spelling_forms(words: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Groups the words of a corpus under the much more common words that they are one edit from.

    ``words`` has a row for each occurrence, with the column ``word``; others are ignored. Nulls, words of fewer than
    ``min_chars`` characters and words that occur less than ``min_count`` times are left out, and an empty table gives an
    empty result. Returns for each distinct word: ``n`` (its occurrences), ``n_near`` (words one inserted, deleted or
    replaced character away), ``form`` (the most frequent of them if it occurs at least ``ratio`` times as often, of equal
    ones the first in code-point order, else null), ``form_n`` (its occurrences) and ``root`` (where following forms ends).
    """
    vocabulary = saved(
        words.select(F.col("word").cast("string").alias("word")).where(F.char_length("word") >= min_chars)
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count),
        "vocabulary",
    )
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary, min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    formed = saved(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    roots = _ends(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
