"""Structured Streaming jobs: incremental cleaning, request validation and request scoring.

All three read landed Parquet files as a stream and keep a checkpoint, so a
restart resumes from the last committed micro-batch. Sinks are exactly-once:
the file sink commits through its own log, and ``foreachBatch`` sinks write
each micro-batch to a folder named by its batch id with overwrite, so a
replayed batch replaces its own output instead of duplicating it.

Incremental cleaning keeps a table with, per issue, the surviving copy with the
smallest export position seen so far. Each micro-batch is folded into it by key:
the table is written anew from the one before, in turns to one of two slots, so
it does not grow with the number of runs, and a batch that is cut off or
repeated finds what it started from unchanged. A write costs as much as the
table, so let a trigger take in many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.models.bundle import Bundle
from closecast.operators import cleaning
from closecast.operators import requests as req
from closecast.operators import scoring
from closecast.sources.tables import Anchors, Registry

CLEAN_STREAM_TABLE = (
    "repo string, issue_id string, created_at timestamp, state_reason string, time_to_close_hours double, target int, "
    "domain string, src_pos long, batch long"
)
CLEAN_STREAM_COLUMNS = [field.split()[0] for field in CLEAN_STREAM_TABLE.split(", ")[:7]]


def read_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streams the Parquet files of table ``name`` (``name.parquet`` or ``name/*.parquet``) under ``folder``."""
    template = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(template).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = spark.read.parquet(template).inputFiles()
    if files and files[0].endswith(f"/{name}.parquet"):  # the table is a single file
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(template)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def first_copies(copies: DataFrame) -> DataFrame:
    """Per issue, the copy with the smallest export position."""
    row = F.struct("src_pos", *[c for c in CLEAN_STREAM_COLUMNS if c not in ("repo", "issue_id")])
    return copies.groupBy("repo", "issue_id").agg(F.min(row).alias("row")).select("repo", "issue_id", "row.*")


def start_clean_stream(items: DataFrame, registry: Registry, anchors: Anchors, out_dir: str,
                       available_now: bool = True):
    """Folds arriving items into the cleaned table below ``out_dir``; an item of an unregistered repo stops the stream."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        cleaning.require_registered(batch, registry)
        labelled = cleaning.with_horizon_label(cleaning.kept_copies(batch, registry, anchors), anchors.horizon_hours)
        copies = labelled.withColumn("domain", cleaning.domain_of(registry, F.col("repo"))).select(*CLEAN_STREAM_COLUMNS, "src_pos")
        if batch_id:
            copies = copies.unionByName(_slot(batch.sparkSession, out_dir, batch_id - 1).drop("batch"))
        table = first_copies(copies).withColumn("batch", F.lit(batch_id).cast("long"))
        table.write.mode("overwrite").parquet(f"{out_dir}/table/slot={batch_id % 2}")

    writer = items.writeStream.foreachBatch(fold).option("checkpointLocation", f"{out_dir}/checkpoint")
    return _run(writer, available_now)


def _slot(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    return spark.read.schema(CLEAN_STREAM_TABLE).parquet(f"{out_dir}/table/slot={batch_id % 2}")


def read_clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current cleaned table. No batch removes an issue, so the slot with the larger batch number is the newer one."""
    table = spark.read.schema(CLEAN_STREAM_TABLE).parquet(f"{out_dir}/table")
    newest = table.agg(F.max("batch")).collect()[0][0]
    return table.where(F.col("batch") == newest).select(*CLEAN_STREAM_COLUMNS)


def start_validate_stream(requests: DataFrame, out_dir: str, available_now: bool = True):
    """Validates arriving requests; valid rows and quarantined rows go to separate sinks."""
    validated = req.validate_requests(requests)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("is_valid")).write.mode("overwrite").parquet(f"{out_dir}/valid/batch={batch_id}")
        batch.where(~F.col("is_valid")).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    writer = validated.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/checkpoint")
    return _run(writer, available_now)


def read_validated(spark: SparkSession, out_dir: str) -> DataFrame:
    valid = spark.read.parquet(f"{out_dir}/valid")
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    return valid.unionByName(quarantine).select(*req.VALIDATED_COLUMNS)


def start_score_stream(requests: DataFrame, bundle: Bundle, registry: Registry, out_dir: str,
                       available_now: bool = True):
    """Scores arriving valid requests with a bundle loaded once; appends to a Parquet file sink."""
    valid = req.validate_requests(requests).where(F.col("is_valid"))
    scored = scoring.predict(valid, bundle, registry, ["request_id", "batch_id", "pos", "repo"])
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_dir}/predictions").option("checkpointLocation", f"{out_dir}/checkpoint"))
    return _run(writer, available_now)


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/predictions")
