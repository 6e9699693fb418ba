"""Streaming trackers and curation jobs: final tables equal the batch answer, restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from palletry.plans import curation
from palletry.sources.tables import  read_raw
from tests.conftest import rows_of


def split_log(data_dir: str, scale: str, parts: int, table: str = "wh_tran") -> tuple[str, list[str]]:
    """Copy a table into ``parts`` Parquet files cut by row order, in a fresh folder; returns (folder, files)."""
    rows = pq.read_table(os.path.join(data_dir, scale, f"{table}.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    staging = tempfile.mkdtemp(prefix="stream-stage-")
    step = math_ceil(rows.num_rows, parts)
    files = []
    for k in range(parts):
        name = f"part-{k:03d}.parquet"
        pq.write_table(rows.slice(k * step, step), os.path.join(staging, name))
        files.append(name)
    return folder, [os.path.join(staging, f) for f in files]


def math_ceil(a: int, b: int) -> int:
    return -(-a // b)


def move_in(path: str, folder: str) -> None:
    os.replace(path, os.path.join(folder, os.path.basename(path)))


@pytest.fixture()
def job_dir():
    return tempfile.mkdtemp(prefix="stream-job-")


def test_scan_log_load_survives_restart(spark, data_dir, job_dir):
    source, parts = split_log(data_dir, "sf0.001", 3)
    move_in(parts[0], source)
    move_in(parts[1], source)
    first = curation.curate_scan_log(spark, source, job_dir, files_per_batch=1).count()
    again = curation.curate_scan_log(spark, source, job_dir, files_per_batch=1).count()
    assert first == again
    move_in(parts[2], source)
    final = curation.curate_scan_log(spark, source, job_dir, files_per_batch=1)
    expected = curation.curate_scan_log_batch(read_raw(spark, os.path.join(data_dir, "sf0.001"), "wh_tran"))
    assert rows_of(final.collect()) == rows_of(expected.collect())


def test_scan_log_load_does_not_depend_on_the_order_of_files(spark, data_dir, job_dir):
    source, parts = split_log(data_dir, "sf0.001", 3)
    for part in reversed(parts):
        move_in(part, source)
        final = curation.curate_scan_log(spark, source, job_dir)
    expected = curation.curate_scan_log_batch(read_raw(spark, os.path.join(data_dir, "sf0.001"), "wh_tran"))
    assert rows_of(final.collect()) == rows_of(expected.collect())
    assert expected.filter("late").count() > 0


def test_late_flag_matches_brute_force(spark, data_dir):
    rows = curation.curate_scan_log_batch(read_raw(spark, os.path.join(data_dir, "sf0.001"), "wh_tran")).collect()
    rows = sorted(rows, key=lambda r: r["tran_log_id"])
    best = None
    for r in rows:
        late = best is not None and (best - r["scan_ts"]).total_seconds() > 3600
        assert r["late"] == late
        best = r["scan_ts"] if best is None else max(best, r["scan_ts"])


def test_curated_orders_keep_every_row(spark, data_dir):
    raw = read_raw(spark, os.path.join(data_dir, "odd"), "wh_order")
    curated, quarantine = curation.curate_orders(raw)
    assert curated.count() + quarantine.count() == raw.count()
    out = tempfile.mkdtemp(prefix="curated-")
    curation.write_curated_orders(curated, quarantine, out)
    curation.write_curated_orders(curated, quarantine, out)
    written = spark.read.parquet(os.path.join(out, "orders"))
    assert written.count() == curated.count()
    assert set(written.columns) == {*raw.columns, "order_day"}


def test_stock_snapshot_counts_copies(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    current, quarantine = curation.curate_stock_snapshot(
        read_raw(spark, folder, "wh_stock"), read_raw(spark, folder, "wh_item"), read_raw(spark, folder, "wh_location")
    )
    assert current.agg(F.sum("copies")).first()[0] == read_raw(spark, folder, "wh_stock").count()
    assert quarantine.filter(F.col("known_item") & F.col("known_location")).count() == 0
