"""Properties of the allocation and totals, and checks that the plans stay inside Spark's fast paths."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from palletry import jobs
from palletry.operators.allocation import allocate_cartons, rank_cartons
from palletry.plans import orders
from palletry.sources.tables import load_warehouse


def carton_frame(spark, seed: int):
    rng = random.Random(seed)
    rows = []
    for item_no in range(5):
        for k in range(rng.randint(1, 8)):
            rows.append((f"I{item_no}", f"BS-{rng.randint(1, 30):03d}", f"LP{item_no}{k:03d}", float(rng.randint(1, 9))))
    return spark.createDataFrame(rows, "item_number string, location_id string, hu_id string, actual_qty double")


@pytest.mark.parametrize("seed", range(4))
def test_allocation_pulls_a_prefix_and_more_need_never_pulls_fewer(spark, seed):
    cartons = carton_frame(spark, seed)
    ranked = {(r["item_number"], r["hu_id"]): r["pull_rank"] for r in rank_cartons(cartons).collect()}
    previous = None
    for need in (0.0, 3.0, 7.0, 15.0, 40.0):
        pulled = allocate_cartons(cartons.withColumn("need", F.lit(need)), F.col("need"), F.lit(1.0), "cover").collect()
        per_item: dict[str, list[int]] = {}
        for r in pulled:
            per_item.setdefault(r["item_number"], []).append(ranked[(r["item_number"], r["hu_id"])])
        for ranks in per_item.values():
            assert sorted(ranks) == list(range(1, len(ranks) + 1))
        counts = {k: len(v) for k, v in per_item.items()}
        if previous is not None:
            assert all(counts.get(k, 0) >= v for k, v in previous.items())
        previous = counts


def test_status_breakdown_sums_to_its_total(spark, data_dir):
    wh = load_warehouse(spark, os.path.join(data_dir, "sf0.01"))
    detail = orders.open_lines_by_status(wh).agg(F.sum("total_units")).first()[0]
    assert detail == orders.open_lines_total(wh).first()["total_units"]


PLAN_CHECKED = [
    "replen_by_order_date", "replen_expedited", "empty_pick_face", "supply_coverage", "potential_shorts",
    "backlog_daily", "expedited_ship_validation", "manual_pick_by_date", "consolidation_status",
    "employee_daily_activity", "order_cycle_times", "hourly_floor_throughput", "carton_movement_history",
    "pick_face_allocation", "heavy_hitter_items", "approx_orders_packed_by_hour", "import_reconciliation",
]


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plan_has_no_python_or_cartesian_steps(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.sla_queue(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ship_to_addr1" not in plan


@pytest.mark.parametrize("seed", range(3))
def test_bucketed_running_order_equals_one_window(spark, seed):
    from pyspark.sql import Window

    from palletry.operators.allocation import ordered_running

    rng = random.Random(seed)
    rows = []
    for k in range(400):
        # one hot group holds most rows; NULL groups and NULL sort keys included
        group = "HOT" if k % 5 else rng.choice(["G1", "G2", None])
        ts = None if rng.random() < 0.05 else rng.randint(0, 50)
        rows.append((group, ts, k, float(rng.randint(0, 9))))
    df = spark.createDataFrame(rows, "grp string, ts int, id int, qty double")
    order = [F.col("ts").asc_nulls_first(), F.col("id")]
    got = ordered_running(df, ["grp"], F.floor(F.col("ts") / F.lit(7)), order, value="qty", next_of="ts")
    w = Window.partitionBy("grp").orderBy(*order)
    expected = df.select(
        "id", F.row_number().over(w).alias("pull_rank"),
        F.sum("qty").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_total"),
        F.lead("ts").over(w).alias("next_ts"),
    )
    assert got.count() == len(rows)

    def as_dict(d):
        return {r["id"]: (r["pull_rank"], r["running_total"], r["next_ts"]) for r in d.collect()}

    assert as_dict(got.select("id", "pull_rank", "running_total", "next_ts")) == as_dict(expected)


def test_day_filters_equal_the_date_cast_at_the_boundaries(spark):
    import datetime as dt

    from palletry.functions.time import after_day, on_days

    stamps = [dt.datetime(2026, 11, 27, 23, 59, 59, 999999), dt.datetime(2026, 11, 28), dt.datetime(2026, 11, 29, 12),
              dt.datetime(2026, 11, 30, 23, 59, 59, 999999), dt.datetime(2026, 12, 1), None]
    df = spark.createDataFrame([(k, s) for k, s in enumerate(stamps)], "k int, ts timestamp_ntz")
    day = F.col("ts").cast("date")

    def keys(cond):
        return sorted(r["k"] for r in df.filter(cond).collect())

    assert keys(on_days("ts", "2026-11-28", "2026-11-30")) == keys(day.between("2026-11-28", "2026-11-30")) == [1, 2, 3]
    assert keys(on_days("ts", "2026-11-29")) == keys(day == F.lit("2026-11-29").cast("date")) == [2]
    assert keys(after_day("ts", "2026-11-29")) == keys(day > F.lit("2026-11-29").cast("date")) == [3, 4]


@pytest.mark.parametrize("report", [jobs.replen_by_sla, jobs.manual_pick_by_date, jobs.potential_shorts])
def test_order_day_filters_reach_the_scan(spark, data_dir, report):
    plan = report(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "wh_order.parquet" in line]
    assert scans and all("PushedFilters: [" in s and "order_date" in s.split("PushedFilters: [")[1] for s in scans)


def test_only_moves_are_shuffled_to_find_repeated_log_rows(spark, data_dir):
    plan = jobs.carton_movement_history(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    shuffled = [part.split("FileScan")[0] for part in plan.split("Exchange hashpartitioning(tran_log_id")[1:]]
    assert shuffled and all("IN (201,202,614,800)" in part for part in shuffled)
