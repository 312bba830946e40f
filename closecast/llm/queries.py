"""Corpus jobs over a folder of tables: each applies one operator to a whole table and returns its digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.benchmarks import find_benchmark_text
from closecast.llm.embeddings import link_embeddings
from closecast.llm.language import detected_language, fit_language
from closecast.llm.licenses import scan_licenses
from closecast.llm.lines import drop_repeated_lines
from closecast.llm.packing import pack_documents
from closecast.llm.repeats import remove_repeats
from closecast.llm.simhash import simhash_groups
from closecast.llm.token_files import read_token_files, write_token_files
from closecast.llm.tokens import tokenizer_file
from closecast.llm.toxicity import fit_toxicity, toxicity_score
from closecast.session import configure, work_path
from closecast.sources.tables import load

WORD_VOCABULARY = "word_bpe_49k.json"
TOXIC_SCORE = 0.3


def documents(spark: SparkSession, root: str) -> DataFrame:
    return load(configure(spark), root, "documents")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files and returns where each one lies in them and a checksum of its ids."""
    path = work_path(spark, "token-files")
    write_token_files(documents(spark, root), tokenizer_file(WORD_VOCABULARY), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens and returns the place and a checksum of every piece."""
    packed = pack_documents(documents(spark, root), tokenizer_file(WORD_VOCABULARY))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drops lines that an earlier document holds and returns how many went and a digest of what stays."""
    return drop_repeated_lines(documents(spark, root)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Reports for every document how many of its words repeat a benchmark passage, and from which items."""
    return find_benchmark_text(documents(spark, root), load(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups documents by SimHash fingerprints of four-word shingles that differ in at most four bits."""
    return simhash_groups(documents(spark, root), shingle_words=4, max_bits=4).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def is_held_out() -> Column:
    """A fixed quarter of the documents, by doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document for toxicity by a grammar that learned from labelled documents outside the held-out quarter."""
    docs = documents(spark, root)
    model = fit_toxicity(docs, load(spark, root, "labels").where(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def language(spark: SparkSession, root: str) -> DataFrame:
    """Predicts the language of every document from words learned outside the held-out quarter."""
    docs = documents(spark, root)
    found = detected_language(fit_language(docs.where(~is_held_out())))
    return docs.select("doc_id", is_held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Lists the licenses that each document names, with the places of the plainest phrases."""
    return scan_licenses(documents(spark, root)).withColumns({
        "base_labels": F.array_join("base_labels", ","), "labels": F.array_join("labels", ",")
    })


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Counts the near duplicates of every embedding and names their groups."""
    return link_embeddings(load(configure(spark), root, "embeddings"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Removes passages of 400 bytes and more that occur more than once and returns a digest of what stays."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return remove_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
