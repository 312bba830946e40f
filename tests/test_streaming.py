"""Streaming jobs equal their batch counterparts, across a restart with new files."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from closecast.operators import requests as req
from closecast.plans import cleaning, models, streams
from closecast.sources.tables import anchors_at, load, registry_at
from closecast.streaming import jobs
from tests.conftest import rows_of


def _split_table(src: str, dst_dir: str, name: str, parts: int) -> list[str]:
    """Copies a table as several Parquet files (made-up arrival batches for the test)."""
    table = pq.read_table(src)
    os.makedirs(dst_dir, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    # reverse the export order so later copies of an item tend to arrive first
    order = list(range(table.num_rows))[::-1]
    files = []
    for i in range(parts):
        chunk = table.take(order[i * step:(i + 1) * step])
        path = os.path.join(dst_dir, f"part-{i}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def test_stream_clean_equals_batch_across_restart(spark, sf0001, tmp_path):
    staging = tmp_path / "staging"
    _split_table(os.path.join(sf0001, "issue_items.parquet"), str(staging), "issue_items", 4)
    source = tmp_path / "source" / "issue_items.parquet"
    os.makedirs(source)
    out = str(tmp_path / "out")
    registry, anchors = registry_at(spark, sf0001), anchors_at(spark, sf0001)
    for batch in ([0, 1], [2, 3]):
        for i in batch:
            shutil.copy(staging / f"part-{i}.parquet", source / f"part-{i}.parquet")
        items = jobs.read_stream(spark, str(tmp_path / "source"), "issue_items", files_per_trigger=1)
        jobs.start_clean_stream(items, registry, anchors, out)
    got = jobs.read_clean_table(spark, out)
    want = cleaning.cleaned(spark, sf0001).select(*jobs.CLEAN_STREAM_COLUMNS)
    cols = jobs.CLEAN_STREAM_COLUMNS
    assert rows_of(got.toPandas(), cols) == rows_of(want.toPandas(), cols)


def test_stream_validation_exactly_once(spark, sf0001, tmp_path):
    staging = tmp_path / "staging"
    _split_table(os.path.join(sf0001, "prediction_requests.parquet"), str(staging), "prediction_requests", 3)
    source = tmp_path / "source" / "prediction_requests.parquet"
    os.makedirs(source)
    out = str(tmp_path / "out")
    for batch in ([0], [1, 2]):
        for i in batch:
            shutil.copy(staging / f"part-{i}.parquet", source / f"part-{i}.parquet")
        jobs.start_validate_stream(jobs.read_stream(spark, str(tmp_path / "source"), "prediction_requests"), out)
    # a run with nothing new must not write anything twice
    jobs.start_validate_stream(jobs.read_stream(spark, str(tmp_path / "source"), "prediction_requests"), out)
    got = jobs.read_validated(spark, out)
    want = req.validate_requests(spark.read.parquet(os.path.join(sf0001, "prediction_requests.parquet"))).select(
        *req.VALIDATED_COLUMNS
    )
    assert got.count() == got.select("request_id").distinct().count() == want.count()
    cols = req.VALIDATED_COLUMNS
    assert rows_of(got.toPandas(), cols) == rows_of(want.toPandas(), cols)
    assert got.where(~F.col("is_valid")).count() == want.where(~F.col("is_valid")).count()


def test_score_stream_goes_on_where_it_stopped(spark, sf0001, tmp_path):
    root = str(tmp_path)
    for name in ("issue_items", "scrape_manifest", "repo_registry"):
        load(spark, sf0001, name).write.parquet(f"{root}/{name}.parquet")
    requests = load(spark, sf0001, "prediction_requests")
    first, rest = requests.where("request_id % 3 = 0"), requests.where("request_id % 3 != 0")
    first.write.parquet(f"{root}/prediction_requests.parquet")
    before = streams.stream_score_requests(spark, root).toPandas()
    assert (before.request_id % 3 == 0).all()
    rest.write.mode("append").parquet(f"{root}/prediction_requests.parquet")
    after = streams.stream_score_requests(spark, root)
    columns = ["request_id", "p_close_7d", "predicted_class", "confidence_band", "scope_caveat"]
    assert rows_of(after.toPandas(), columns) == rows_of(models.score_requests(spark, root).toPandas(), columns)
    files = {r.file: r.low for r in after.groupBy(F.input_file_name().alias("file")).agg(F.min(F.col("request_id") % 3).alias("low")).collect()}
    assert len(before) < after.count() and set(files.values()) == {0, 1}  # the second call wrote only what was new
