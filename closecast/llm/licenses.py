"""License notices in documents, found by ordered signature rules with DataFrame operations only.

A rule is a regular expression over a text's words, a keyword and a priority. The keyword is a whole
word of everything that the rule matches. Each keyword found among a text's words brings in its own rules. Of
detections that lie within each other only the outer one counts, and of several on the same words the one with the
best priority.

Texts are split into words once: a table keeps how many each has and, where a keyword is among them, the words.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.llm.license_notices import notice_signatures
from closecast.llm.lines import ascii_lower
from closecast.session import saved

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases that name a license by themselves, and their labels.
BASE = {
    "gnu general public license": ("gpl", "gnu"),
    "apache license": ("apache", "apache"),
    "cc by": ("cc-by", "cc"),
    "mit license": ("mit", "license"),
}
# License families: label, keyword, names (as patterns over words) and versions.
FAMILIES = [
    ("gpl", "gnu", r"gnu (?:general public license|gpl)", ["1", "2", "3"]),
    ("gpl", "gpl", r"gpl", ["1", "2", "3"]),
    *[("gpl", name, name, []) for name in ("gpl1", "gpl2", "gpl3", "gplv1", "gplv2", "gplv3")],
    ("lgpl", "gnu", r"gnu (?:lesser|library) general public license", ["2", "2 1", "3"]),
    ("lgpl", "lgpl", r"lgpl", ["2", "2 1", "3"]),
    *[("lgpl", name, name, []) for name in ("lgpl2", "lgpl3", "lgplv2", "lgplv3")],
    ("agpl", "gnu", r"gnu affero general public license", ["1", "3"]),
    ("agpl", "agpl", r"agpl", ["1", "3"]),
    *[("agpl", name, name, []) for name in ("agpl3", "agplv3")],
    ("gfdl", "gnu", r"gnu free documentation license", ["1 1", "1 2", "1 3"]),
    ("apache", "apache", r"apache (?:software )?license", ["1 0", "1 1", "2 0"]),
    ("mit", "license", r"mit license", ["1"]),
    ("mit", "expat", r"expat license", ["1"]),
    ("mit", "x11", r"x11 license", ["1"]),
    ("bsd", "bsd", r"(?:(?:new|modified|simplified|revised) )?(?:[0234] clause )?bsd(?: style)? license", ["2", "3", "4"]),
    ("isc", "isc", r"isc license", ["1"]),
    ("mpl", "mozilla", r"mozilla public license", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse", r"eclipse public license", ["1 0", "2 0"]),
    ("cddl", "cddl", r"cddl", ["1 0", "1 1"]),
    ("cddl", "distribution", r"common development and distribution license", ["1 0", "1 1"]),
    ("eupl", "eupl", r"eupl", ["1 1", "1 2"]),
    ("eupl", "european", r"european union public licen[cs]e", ["1 1", "1 2"]),
    ("artistic", "artistic", r"artistic license", ["1 0", "2 0"]),
    ("boost", "boost", r"boost software license", ["1 0"]),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ["1"]),
    ("zlib", "zlib", r"zlib(?: libpng)? license", ["1"]),
    ("cc0", "cc0", r"cc0", ["1 0"]),
    ("cc-by", "cc", r"cc by", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-sa", "cc", r"cc by sa", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc", "cc", r"cc by nc", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nd", "cc", r"cc by nd", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc-sa", "cc", r"cc by nc sa", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by", "creative", r"creative commons attribution(?: license)?", ["2 0", "3 0", "4 0"]),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike(?: license)?", ["2 0", "3 0", "4 0"]),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial(?: license)?", ["2 0", "3 0", "4 0"]),
]
# Phrasings around a family's name, best priority first, and how sure a match is. {name} and {version} are filled in.
PHRASINGS = [
    (r"(?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?{name}", 0.95),
    (r"under the terms (?:of|and conditions of) (?:the )?{name}", 0.9),
    (r"spdx license identifier {name}", 0.95),
    (r"(?:see|read) the (?:file )?{name}", 0.7),
    (r"{name}", 0.6),
]
VERSIONED = (r"{name} (?:version |v )?{version}(?: or (?:any )?later)?", 0.9)


def signature_rules() -> list[tuple]:
    """All rules in order of priority: label, keyword, pattern over words, priority, confidence and whether it is a base rule."""
    rules = [(label, keyword, phrase, 0.6, True) for phrase, (label, keyword) in BASE.items()]
    rules += [(*signature, False) for signature in notice_signatures()]
    for pattern, confidence in PHRASINGS[:-1]:
        rules += [(label, key, pattern.format(name=name), confidence, False) for label, key, name, _ in FAMILIES]
    for label, keyword, name, versions in FAMILIES:
        rules += [(label, keyword, VERSIONED[0].format(name=name, version=v), VERSIONED[1], False) for v in versions]
    pattern, confidence = PHRASINGS[-1]
    rules += [(label, key, pattern.format(name=name), confidence, False) for label, key, name, _ in FAMILIES]
    return [(*rule[:3], priority, *rule[3:]) for priority, rule in enumerate(rules)]


def _rule_table(spark: SparkSession) -> DataFrame:
    names = ("label", "keyword", "pattern", "priority", "confidence", "is_base")
    rows = json.dumps([dict(zip(names, rule)) for rule in signature_rules()])
    schema = "array<struct<label string, keyword string, pattern string, priority int, confidence double, is_base boolean>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(rows), schema)))


def _read_words(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``text_hash``, ``n_words``, its ``keywords`` and, if it has any, its ``words`` between single spaces."""
    keywords = F.array(*[F.lit(k) for k in sorted({rule[1] for rule in signature_rules()})])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = (
        docs.select("doc_id", F.xxhash64(text).alias("text_hash"),
                    F.trim(F.regexp_replace(ascii_lower(text), f"{SEPARATOR}+", " ")).alias("words"))
        .withColumn("parts", F.split("words", " "))
        .withColumn("keywords", F.array_intersect("parts", keywords))
    )
    return saved(
        read.select(
            "doc_id", "text_hash", F.when(F.col("words") == "", 0).otherwise(F.size("parts")).cast("long").alias("n_words"),
            "keywords", F.when(F.size("keywords") > 0, F.concat(F.lit(" "), "words", F.lit(" "))).alias("words"),
        ),
        "license-words",
    )


def license_detections(docs: DataFrame) -> DataFrame:
    """Every place where a rule matches, before any is suppressed.

    Returns ``doc_id``, ``text_hash``, ``label``, ``priority``, ``confidence``, ``is_base`` and the first and last word
    of the match (``start``, ``end``, words counted from 0).
    """
    return _detections(_read_words(docs))


def _detections(read: DataFrame) -> DataFrame:
    # Each match is marked at both ends, so that the marked words tell where it lies.
    marked = (
        read.select("doc_id", "text_hash", "words", F.explode("keywords").alias("keyword"))
        .join(F.broadcast(_rule_table(read.sparkSession)), "keyword")
        .withColumn("pattern", F.concat(F.lit("(?<= )("), "pattern", F.lit(")(?= )")))
        .where("words rlike pattern")
        .withColumn("marked", F.expr(r"split(trim(regexp_replace(words, pattern, '\u0001$1\u0002')), ' ')"))
    )
    starts = F.expr(r"filter(transform(marked, (w, i) -> if(startswith(w, '\u0001'), i, null)), i -> i is not null)")
    ends = F.expr(r"filter(transform(marked, (w, i) -> if(endswith(w, '\u0002'), i, null)), i -> i is not null)")
    return marked.select(
        "doc_id", "text_hash", "label", "priority", "confidence", "is_base",
        F.inline(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias("start", "end"),
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every document.

    Needs ``doc_id`` and ``text``; further columns are ignored. A null or empty text has no words and no labels.
    Equal rows are each returned.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and ``last_word`` (their smallest
    and largest start, else null), ``base_labels`` and ``labels`` (sorted arrays) and ``score``, the confidence of the
    surest detection that counts.
    """
    row = ["doc_id", "text_hash"]
    before = Window.partitionBy(*row).orderBy("start", F.desc("end"), "priority").rowsBetween(Window.unboundedPreceding, -1)
    base, read = F.col("is_base"), _read_words(docs)
    found = (
        _detections(read)
        .withColumn("counts", F.coalesce(F.max("end").over(before) < F.col("end"), F.lit(True)))
        .groupBy(*row)
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).alias("first_word"),
            F.max(F.when(base, F.col("start"))).alias("last_word"),
            F.sort_array(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
            F.sort_array(F.collect_set(F.when(base | F.col("counts"), F.col("label")))).alias("labels"),
            F.max(F.when(F.col("counts"), F.col("confidence"))).alias("score"),
        )
        .withColumnRenamed("doc_id", "found_id")
    )
    counted = read.select("doc_id", "text_hash", "n_words")
    none = F.array().cast("array<string>")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (counted["text_hash"] == found["text_hash"])
    return counted.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), F.col("first_word").cast("long"),
        F.col("last_word").cast("long"), F.coalesce("base_labels", none).alias("base_labels"),
        F.coalesce("labels", none).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
