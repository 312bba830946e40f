"""Reading what arrives as JSON: raw tracker exports and posted scoring requests.

An export is a file ``{owner}__{name}.json`` with a repo's items, either as one JSON array or as one JSON object per line.
Both are read in splits. An array may stand on a single line, so it is read up to each closing brace: what lies before a
split tells whether the split begins within a string and how deep, and with that its items are found. Whether an item has the keys
``pull_request`` and ``milestone`` is taken from its list of keys, because a typed parse cannot tell a JSON null from an
absent key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from closecast.operators.requests import is_json_object, validate_requests
from closecast.session import checkpoint_root, saved

ITEM_SCHEMA = (
    "id BIGINT, number BIGINT, title STRING, body STRING, state STRING, state_reason STRING, "
    "created_at STRING, updated_at STRING, closed_at STRING, comments BIGINT, "
    "labels ARRAY<STRUCT<name: STRING>>, user STRUCT<login: STRING, type: STRING>, "
    "author_association STRING, assignees ARRAY<STRING>"
)
FILE = "_metadata.file_name"
WHITE_SPACE = " \t\r\n"


def _key_text(item: Column, keys: Column, name: str) -> Column:
    """The key's JSON text when present ('null' for a JSON null); SQL null when the key is absent."""
    return F.when(F.array_contains(keys, F.lit(name)),
                  F.coalesce(F.get_json_object(item, f"$.{name}"), F.lit("null")))


def _or_fail(valid: Column, value: Column) -> Column:
    return F.when(F.coalesce(valid, F.lit(False)), value).otherwise(F.raise_error(F.concat(F.lit("not valid JSON: "), F.col("file"))))


def _lines(spark: SparkSession, files: str, arrays: list[str]) -> DataFrame:
    """(file, src_pos, item): the lines that are not blank, of all files but ``arrays``.

    ``src_pos`` rises with the order in the file: it is the byte at which the line's split begins plus the line's place in
    its task, and a split never has more lines than bytes.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lines = spark.read.text(files, lineSep="\n").where(~F.col(FILE).isin(arrays)).select(
        F.col(FILE).alias("file"), (F.col("_metadata.file_block_start") + place).alias("src_pos"), F.btrim("value", F.lit(WHITE_SPACE)).alias("item")
    )
    return lines.where("item != ''")


def _pieces(spark: SparkSession, files: str) -> DataFrame:
    """(file, split, value): the text before each closing brace, in order within a split, which is named by its first byte."""
    return spark.read.text(files, lineSep="}").select(F.col(FILE).alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")


def _after(parts: list[bytes], in_string: bool, depth: int) -> tuple[bool, int]:
    """The state after a piece, given as its ``parts`` between quotes, and the brace that follows it."""
    depth += sum(part.count(b"{") for part in parts[in_string::2])
    in_string ^= len(parts) % 2 == 0
    return in_string, depth - (not in_string)


def _parts(piece: bytes) -> list[bytes]:
    # no piece ends within an escape, since a brace is never escaped
    return piece.replace(b"\\\\", b"").replace(b'\\"', b"").split(b'"')


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _split_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state after each split if it begins outside a string, and if it begins within one."""
    ends: dict[tuple[str, int], list[tuple[bool, int]]] = {}
    for file, split, value in _rows(batches):
        parts = _parts(value)
        ends[file, split] = [_after(parts, *state) for state in ends.get((file, split), [(False, 0), (True, 0)])]
    rows = [{"file": f, "split": s, "in_string": [e[0] for e in both], "depth": [e[1] for e in both]} for (f, s), both in ends.items()]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _split_starts(ends: list[Row]) -> dict[tuple[str, int], tuple[bool, int]]:
    """The state in which each split begins. The brace counted after the last piece leaves a complete array at depth -1."""
    starts: dict[tuple[str, int], tuple[bool, int]] = {}
    last: dict[str, tuple[bool, int]] = {}
    for end in sorted(ends, key=lambda e: (e.file, e.split)):
        in_string, depth = starts[end.file, end.split] = last.get(end.file, (False, 0))
        last[end.file] = end.in_string[in_string], depth + end.depth[in_string]
    for file, state in last.items():
        if state != (False, -1):
            raise ValueError(f"not valid JSON: {file}")
    return starts


def _cut(starts: dict[tuple[str, int], tuple[bool, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins pieces to items. An item that goes on in another split comes in parts, of which one begins and one ends it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, place, first, begins = None, [], 0, 0, True
        state = (False, 0)

        def item(ends: bool) -> dict:
            text = b"}".join([*held, b""])
            return {"file": at[0], "src_pos": at[1] + first, "begins": begins, "ends": ends, "item": text}

        for batch in batches:
            found = []
            for file, split, value in _rows([batch]):
                if at != (file, split):
                    if held:
                        found.append(item(False))
                    at, held, place, first, state = (file, split), [], 0, 0, starts[file, split]
                    begins = state == (False, 0)
                held.append(value)
                place += 1
                state = _after(_parts(value), *state)
                if state == (False, 0):
                    found.append(item(True))
                    held, first, begins = [], place, True
            if found:
                yield pa.RecordBatch.from_pylist(found)
        if held:
            yield pa.RecordBatch.from_pylist([item(False)])

    return run


def _array_items(spark: SparkSession, files: str, arrays: list[str]) -> DataFrame:
    """(file, src_pos, item): the items of the files ``arrays``, each of which is one JSON array."""
    checkpoint_root(spark)
    # both passes must see the same splits
    pieces = _pieces(spark, files).where(F.col("file").isin(arrays)).withColumn("value", F.col("value").cast("binary")).checkpoint()
    ends = pieces.mapInArrow(_split_ends, "file string, split long, in_string array<boolean>, depth array<long>")
    cut = pieces.mapInArrow(_cut(_split_starts(ends.collect())), "file string, src_pos long, begins boolean, ends boolean, item binary")
    cut = saved(cut.withColumn("item", F.col("item").cast("string")), "export-items")
    whole = F.col("begins") & F.col("ends")
    number = F.count_if("begins").over(Window.partitionBy("file").orderBy("src_pos"))  # at most two parts for each split
    joined = cut.where(~whole).withColumn("number", number).groupBy("file", "number").agg(
        F.min("src_pos").alias("src_pos"), F.max("ends").alias("ends"),
        F.array_join(F.array_sort(F.collect_list(F.struct("src_pos", "item")))["item"], "").alias("item"),
    )
    start = F.when(F.col("src_pos") == 0, "[").otherwise(",")
    # what follows the last item is the end of the array
    end = F.when(F.col("src_pos") == 0, "[]}").otherwise("]}")
    closed = _or_fail(F.translate("item", WHITE_SPACE, "") == end, F.lit(False))
    items = cut.where(whole).select("file", "src_pos", "ends", "item").unionByName(joined.drop("number")).where(F.col("ends") | closed)
    text = F.btrim("item", F.lit(WHITE_SPACE))
    return items.select("file", "src_pos", _or_fail(F.left(text, F.lit(1)) == start, F.substr(text, F.lit(2))).alias("item"))


def _items(spark: SparkSession, files: str) -> DataFrame:
    """(file, src_pos, item) of all exports, each in its own form; a file that is not valid JSON fails the job."""
    begin = F.left(F.btrim("value", F.lit(WHITE_SPACE)), F.lit(1))
    heads = _pieces(spark, files).where("split = 0").select("file", begin.alias("begin"), F.monotonically_increasing_id().alias("place"))
    starts = heads.groupBy("file").agg(F.min_by("begin", "place").alias("start"))
    arrays = [row.file for row in starts.where("start = '['").collect()]  # one name per repo at most
    items = _lines(spark, files, arrays)
    if arrays:
        items = items.unionByName(_array_items(spark, files, arrays))
    one = F.from_json(F.concat(F.lit("["), "item", F.lit("]")), "array<string>")
    items = items.withColumn("parsed", one).select("file", "src_pos", _or_fail(F.size("parsed") == 1, F.col("parsed")[0]).alias("item"))
    return items.withColumn("item", _or_fail(F.col("item").startswith("{"), F.col("item")))


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Items of every export file under ``folder`` with repo, export position and the raw fields; each is parsed once and written."""
    items = _items(spark, f"{folder.rstrip('/')}/*__*.json")
    repo = F.regexp_replace(F.regexp_replace("file", r"\.json$", ""), "__", "/")
    parsed = items.select(repo.alias("repo"), "src_pos", "item", F.from_json("item", ITEM_SCHEMA).alias("f"),
                          F.json_object_keys("item").alias("_keys"))
    rows = parsed.select(
        "f.id", "f.number", "repo", "src_pos", "f.title", "f.body", "f.state", "f.state_reason", "f.created_at",
        "f.updated_at", "f.closed_at", "f.comments", "f.labels", "f.user", "f.author_association", "f.assignees",
        _key_text(F.col("item"), F.col("_keys"), "milestone").alias("milestone"),
        _key_text(F.col("item"), F.col("_keys"), "pull_request").alias("pull_request"),
    )
    return saved(rows, "exported-items")


def read_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The single requests of posted texts (columns ``post_id`` and ``body``), and the posts that are rejected.

    A post is one request, or has its requests as a list under the key ``issues``, wherever that stands and whatever stands
    beside it. One invalid request, an empty list or anything else in its place rejects the whole post. Returns the
    requests of accepted posts with ``position`` and ``total`` and their typed fields, and (post_id, reason) of the others.
    """
    value = F.when(is_json_object(F.col("body")), F.try_parse_json("body"))
    parsed = posts.select("post_id", value.alias("value")).withColumn("issues", F.variant_get("value", "$.issues", "variant"))
    kind = F.schema_of_variant("issues")
    listed = F.when(kind.startswith("ARRAY"), F.variant_get("issues", "$", "array<variant>"))
    items = F.when(F.col("issues").isNull(), F.array("value")).otherwise(listed)
    fault = (
        F.when(F.col("value").isNull(), "not a JSON object")
        .when(F.col("issues").isNotNull() & ~kind.startswith("ARRAY"), "issues: not a list")
        .when(F.size(listed) == 0, "issues: empty")
    )
    opened = parsed.select("post_id", fault.alias("fault"), F.when(fault.isNull(), items).alias("items"))
    requests = opened.select(
        F.col("post_id").alias("request_id"), "fault", F.size("items").cast("long").alias("total"),
        F.posexplode_outer("items").alias("position", "item"),
    ).withColumn("payload", F.to_json("item")).drop("item")
    judged = saved(validate_requests(requests).withColumnRenamed("request_id", "post_id"), "posted-requests")
    at = F.concat(F.lit("request "), F.col("position").cast("string"), F.lit(": "), F.array_join("errors", "; "))
    first = F.min_by(F.coalesce("fault", at), F.coalesce("position", F.lit(-1)))
    rejected = judged.where(~F.col("is_valid")).groupBy("post_id").agg(first.alias("reason"))
    accepted = judged.join(rejected, "post_id", "left_anti").select(
        "post_id", "position", "total", "title", "body", "repo", "author_association", "user_login", "created_at"
    )
    return accepted, rejected
