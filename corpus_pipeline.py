"""Preparation of a document table for training, in stages that are each written and read again.

Toxic documents go first, then lines that earlier documents hold, near copies of documents and documents
with benchmark passages; what stays is packed into token sequences. Every stage takes an empty table and columns of its
own that the documents may have, and returns all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.benchmarks import find_benchmark_text
from closecast.llm.lines import drop_repeated_lines
from closecast.llm.packing import pack_documents
from closecast.llm.queries import TOXIC_SCORE, WORD_VOCABULARY, is_held_out
from closecast.llm.simhash import simhash_groups
from closecast.llm.tokens import tokenizer_file
from closecast.llm.toxicity import fit_toxicity, toxicity_score
from closecast.session import configure, saved
from closecast.sources.tables import load


def numbered(docs: DataFrame) -> DataFrame:
    """Gives every row a number as its ``doc_id`` and puts the row itself into ``doc``.

    Rows that repeat each other or have no doc_id can so be told apart. They are written, so that the numbers stay.
    """
    return saved(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*docs.columns).alias("doc")), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity grammar scores as toxic; it learns from the labelled ones among them.

    A null or empty text stays. Repeated rows all stay or all go.
    """
    model = fit_toxicity(docs, load(configure(spark), sf_dir, "labels").where(~is_held_out()))
    return docs.where(toxicity_score(model) < TOXIC_SCORE)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that a document with a smaller doc_id holds; every row stays, if need be with an empty text.

    A null text stays null, and rows that share a doc_id keep their lines from each other. ``n_chars``, if there is
    one, is counted anew where lines went.
    """
    configure(spark)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    lines = drop_repeated_lines(docs.select("doc_id", "text", others))
    n_chars = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("others.n_chars")).cast("long")
    changed = {"text": F.col("text"), "n_chars": n_chars}
    return lines.select(*[changed.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near copies: the one with the smallest doc_id.

    Of rows that repeat each other one stays; one without a doc_id stays only if its whole group has none. Texts without
    words are copies of each other.
    """
    configure(spark)
    rows = numbered(docs)
    groups = simhash_groups(rows.select("doc_id", "doc.text"), shingle_words=4, max_bits=4)
    own = F.col("doc.doc_id")
    order = rows.select("doc_id", F.struct(own.isNull().alias("missing"), own.alias("own"), "doc_id").alias("order"))
    first = groups.join(order, "doc_id").groupBy("component_id").agg(F.min("order")["doc_id"].alias("doc_id"))
    return rows.join(first.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi").select("doc.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten or more consecutive words of a benchmark item, or a shorter item as a whole.

    Every row is judged by its own text, whatever its doc_id; a null or empty text stays.
    """
    rows = numbered(docs)
    found = find_benchmark_text(rows.select("doc_id", "doc.text"), load(configure(spark), sf_dir, "benchmark"))
    rejected = found.where("n_hit > 0").select("doc_id")
    return rows.join(rejected.hint("shuffle_hash"), "doc_id", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens: one row per piece of a document, with its ids."""
    configure(spark)
    return pack_documents(docs, tokenizer_file(WORD_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = load(configure(spark), sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
