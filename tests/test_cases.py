"""Hand-worked cases for the rules that reports sharing a shape get differently (all rows invented)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from palletry.functions.time import cutoff_window, in_window, minute_boundaries, ts_lit
from palletry.operators.demand import item_demand, merge_needs
from palletry.plans import  orders, picking
from tests.builders import (
    DAY,
    frame,
    item,
    line,
    order,
    pick,
    stock,
    warehouse,
)

AS_OF = dt.datetime(2026, 11, 30, 22, 0)
RANGE = ("2026-11-28", "2026-11-30")
RELEASED = ("2026-11-20", "2026-11-27")


def pulled(df):
    return sorted(r["hu_id"] for r in df.collect())


def test_unit_picks_count_one_each(spark):
    lines = frame(spark, "wh_order_line", [line("O1", 1, "I1", 3.0), line("O1", 2, "I1", 2.0)])
    picks = frame(spark, "wh_pick", [pick(1, "O1", 1, "I1", 1.0), pick(2, "O1", 1, "I1"), pick(3, "O1", 1, "I1")])
    row = item_demand(lines, picks).collect()[0]
    assert (row["order_qty"], row["picked_qty"]) == (5.0, 1.0)


def test_merged_need_takes_the_larger_side(spark):
    requested = spark.createDataFrame([("I1", 2.0), ("I1", 3.0)], "item_number string, qty double")
    forecast = spark.createDataFrame([("I1", 4.0)], "item_number string, qty double")
    assert merge_needs(requested, forecast).collect()[0]["total_need"] == 5.0


def test_cutoff_window_bounds(spark):
    start = dt.datetime(2026, 11, 29, 13, 0)
    times = [start - dt.timedelta(seconds=1), start, dt.datetime(2026, 11, 30, 13, 10),
             dt.datetime(2026, 11, 30, 13, 10, 1)]
    df = spark.createDataFrame([(t.isoformat(sep=" "),) for t in times], "t string").select(
        in_window(F.col("t").cast("timestamp_ntz"), cutoff_window(AS_OF)).alias("inside")
    )
    assert [r["inside"] for r in df.collect()] == [False, True, True, False]


def test_minutes_count_boundaries(spark):
    df = spark.range(1).select(minute_boundaries(ts_lit("2026-11-30 10:00:59"), ts_lit("2026-11-30 10:01:00")).alias("m"))
    assert df.collect()[0]["m"] == 1


def test_orphan_grace_period(spark):
    def imp(number, ago):
        return {"order_number": number, "order_date": DAY, "order_type": "Ecommerce Order", "carrier_code": "STND",
                "import_status": "P", "inserted_at": AS_OF - ago}

    wh = warehouse(spark, imports=[imp("X1", dt.timedelta(minutes=29)), imp("X2", dt.timedelta(minutes=30)),
                                   imp("X3", dt.timedelta(days=7))])
    assert [r["order_number"] for r in orders.orphan_import_rows(wh, AS_OF).collect()] == ["X2"]


def test_backlog_counts_full_units_but_lines_count_lines(spark):
    wh = warehouse(
        spark,
        order=[order("O1"), order("O2")],
        order_line=[line("O1", 1, "I1", 4.0), line("O2", 1, "I1", 2.0, cancel_qty=2.0)],
    )
    assert orders.backlog_total(wh).collect()[0]["total_units"] == 4.0
    assert orders.open_lines_total(wh).collect()[0]["total_units"] == 1


def test_event_text_maximum_is_alphabetical(spark):
    def event(ts):
        return {"order_number": "O1", "event_type": "CartonPick", "item_number": "I1", "event_ts": ts, "label": "L1"}

    wh = warehouse(
        spark,
        pick=[pick(1, "O1", 1, "I1")],
        pick_event=[event(dt.datetime(2026, 9, 30, 13, 5)), event(dt.datetime(2026, 10, 1, 9, 7))],
    )
    keys = spark.createDataFrame([("O1",)], "order_number string")
    row = picking.pick_events(wh, keys).collect()[0]
    assert row["event_time_text"] == "Sep 30 2026  1:05PM"
    assert row["last_event_ts"] == dt.datetime(2026, 10, 1, 9, 7)
    unlabelled = picking.unlabelled_picks(wh, keys).collect()[0]
    assert unlabelled["quoted_key"] == "'',"


def _import(number: str, day: dt.datetime, status: str = "C", carrier: str = "INS") -> dict:
    return {"order_number": number, "order_date": day, "order_type": "ECOM", "carrier_code": carrier, "pre_paid": "Y",
            "import_status": status, "inserted_at": day}


def test_import_reconciliation_writes_daily_table_and_quarantine(spark):
    day1, day2 = dt.datetime(2026, 11, 28, 8, 0), dt.datetime(2026, 11, 29, 8, 0)
    imports = [
        _import("A1", day1), _import("A1", day1),            # an exact repeat
        _import("a1 ", day1, carrier="INE"),                 # the same order re-imported with another carrier
        _import("B9", day1),                                 # orphan: no such order
        _import("C3", day2, status="e"),                     # error row (status folds to E)
        _import("D4", day2),
    ]
    headers = [order("A1", order_date=day1), order("C3", order_date=day2), order("D4", order_date=day2),
              order("E5", order_date=day2), order("T6", order_date=day2, order_type="TRANSFER ORDER")]
    wh = warehouse(spark, order=headers, imports=imports)
    rows = {r["import_date"]: r.asDict() for r in orders.import_reconciliation(wh).collect()}
    assert rows[day1.date()] == {"import_date": day1.date(), "imports": 4, "exact_repeats": 1, "orphans": 1,
                                 "errors": 0, "reimported_orders": 1, "orders_without_import": 0}
    assert rows[day2.date()] == {"import_date": day2.date(), "imports": 2, "exact_repeats": 0, "orphans": 0,
                                 "errors": 1, "reimported_orders": 0, "orders_without_import": 1}

    out = tempfile.mkdtemp(prefix="import-rec-")
    orders.write_import_reconciliation(wh, out)
    orders.write_import_reconciliation(wh, out)
    daily = spark.read.parquet(os.path.join(out, "daily"))
    assert daily.count() == 2
    quarantine = {(r["order_number"], r["reason"]) for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert quarantine == {("B9", "orphan"), ("C3", "error")}

    # A later run over day 2 only: day 1 keeps what the first run wrote.
    late = warehouse(spark, order=headers[1:], imports=[_import("D4", day2), _import("Z0", day2)])
    orders.write_import_reconciliation(late, out)
    days = {r["import_date"]: r["orphans"] for r in spark.read.parquet(os.path.join(out, "daily")).collect()}
    assert days == {day1.date(): 1, day2.date(): 1}
    quarantine = {r["order_number"] for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert quarantine == {"B9", "Z0"}


def test_repeated_imports_and_matches_repeat_an_orders_units(spark):
    def feed(number, carrier, **kw):
        return {"order_number": number, "order_date": DAY, "order_type": "Ecommerce Order", "carrier_code": carrier,
                "import_status": "P", "inserted_at": DAY, **kw}

    early, late = DAY, DAY + dt.timedelta(hours=2)
    wh = warehouse(
        spark,
        order=[order("O1", wcs_status="M"), order("O2", wcs_status="M"), order("O3"), order("O4")],
        order_line=[line("O1", 1, "I1", 1.0), line("O2", 1, "I1", 1.0), line("O2", 2, "I2", 2.0)],
        imports=[feed("O1", "STND"), feed("O2", "STND"), feed("O2", "STND"), feed("O2", "2DAY"), feed("O2", "2DAY"),
                 feed("O2", "1DAY", import_status="E"), feed("O3", "STND")],
        match=[{"order_number": n, "matched_date": at} for n, at in
               [("O2", early), ("O2", late), ("O2", late), ("O2", late)]],
    )
    rows = {r["order_number"]: r for r in orders.day_order_detail(wh, DAY.date()).collect()}
    shown = {n: (r["pick_qty"], r["import_carrier_code"], r["matched_date"], r["control_status"], r["single_multi"])
             for n, r in rows.items()}
    assert shown == {"O1": (1.0, "STND", None, "Complete", "Single"), "O2": (18.0, "2DAY", late, "Matching", "Multi"),
                     "O3": (None, "STND", None, "Released", "Multi")}
