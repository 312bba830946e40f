"""Removal of lines that earlier documents already hold, with DataFrame operations only.

The lines' hashes are range-partitioned and sorted by document and position, so
the first document of each line streams past first. What comes back is not text
but a bitmap per document: a bit for each line to drop, in words of 64 lines,
of which only those with a bit set are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.session import saved

MIN_LINE_CHARS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_LINES = 64
# A line that very many documents share is handled in this many parts before the parts are combined.
SLICES = 256
LINE = ("hash", "check")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and nothing else changed; pure ASCII takes the fast way."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def _identified(docs: DataFrame) -> DataFrame:
    """Adds the key of a row: its document and its text, so that rows sharing a doc_id stay apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return docs.select(F.struct(*docs.columns).alias("row"), doc.alias("doc"), text.alias("body")).withColumn(
        "text_hash", F.xxhash64("body")
    )


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Bitmaps of the lines that a smaller doc_id already holds.

    A line is compared without white space at its ends and with A-Z lower-cased;
    shorter ones than ``min_chars`` are never dropped. All copies within the first
    document stay. A null text is one empty line, and a null doc_id counts as the
    smallest one.

    Returns ``doc``, ``text_hash`` and ``dropped``, an array of (word, bits) in order of
    ``word``: bit i of word w stands for line 64 w + i. Documents that lose nothing have no row.
    """
    lines = (
        _identified(docs)
        .select("doc", "text_hash", F.posexplode(F.split("body", "\n")).alias("pos", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .where(F.char_length("line") >= min_chars)
        .withColumn("line", ascii_lower(F.col("line")))
        .select(
            "doc", "text_hash", "pos", F.xxhash64("line").alias("hash"), F.hash("line").alias("check"),
            F.pmod(F.hash("doc"), F.lit(SLICES)).alias("slice"),
        )
    )
    in_slice = Window.partitionBy(*LINE, "slice").orderBy("doc", "pos")
    lines = saved(
        lines.repartitionByRange(*LINE, "slice")
        .withColumn("first", F.first("doc").over(in_slice))
        .withColumn("is_later", F.col("doc") != F.col("first")),
        "lines",
    )
    shared = saved(
        lines.groupBy(*LINE)
        .agg(F.min("first").alias("first_doc"), F.max("first").alias("last_first"), F.max("is_later").alias("later"))
        .where("later or last_first > first_doc")
        .select(*LINE, "first_doc"),
        "shared-lines",
    )
    bit = F.expr(f"shiftleft(1L, cast(pos % {WORD_LINES} as int))")
    return (
        lines.join(shared, [*LINE])
        .where("doc > first_doc")
        .groupBy("doc", "text_hash", F.expr(f"cast(pos div {WORD_LINES} as int)").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """The documents without the lines that a smaller doc_id already holds.

    Keeps every row and all columns. ``text`` holds the lines that stay, joined by
    newlines, and ``n_lines`` and ``n_dropped`` are added (replacing columns of those names).
    """
    marked = _identified(docs).join(
        repeated_line_bitmaps(docs, min_chars).hint("shuffle_hash"), ["doc", "text_hash"], "left"
    )
    words = F.map_from_entries("dropped")
    dense = F.transform(
        F.sequence(F.lit(0), F.element_at("dropped", -1)["word"]), lambda w: F.coalesce(words[w], F.lit(0))
    )
    stays = F.expr(
        f"filter(split(body, '\n'), (line, i) -> "
        f"coalesce(getbit(get(dense, cast(i div {WORD_LINES} as int)), i % {WORD_LINES}), 0) = 0)"
    )
    dropped = F.aggregate("dropped", F.lit(0).cast("long"), lambda n, w: n + F.bit_count(w["bits"]))
    text = F.when(F.col("dropped").isNull(), F.col("row.text").cast("string")).otherwise(F.array_join(stays, "\n"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return marked.withColumn("dense", dense).select(
        *others,
        text.alias("text"),
        (F.char_length("body") - F.char_length(F.replace("body", F.lit("\n"), F.lit(""))) + 1)
        .cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
    )
