"""Histories and exception reports against plain Python on small tables (every row here is invented)."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from palletry.plans import exceptions, history
from tests.builders import line, order, pick, stock, warehouse
from tests.test_fulfilment import AS_OF, scan

MINUTE = dt.timedelta(minutes=1)


def short(item: str, at: dt.datetime, label: str | None = "l1 ") -> dict:
    return {"order_number": "o1", "event_type": "ShortPick ", "item_number": item, "event_ts": at, "label": label}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_short_picks_find_cartons_on_their_way(spark, seed):
    draw = random.Random(seed)
    start = AS_OF - dt.timedelta(hours=6)
    moves, events = [], []
    for k in range(120):
        kind = draw.choice(["201", "202", "614", "800"])
        moves.append(scan(k, kind, start + MINUTE * draw.randint(0, 300), hu_id=draw.choice(["LP1", "LP2", "LP3", None]),
                          item_number=draw.choice(["HOT", "HOT", "I2", None]), location_id_2=draw.choice(["ab101", "CART-1", None])))
    events = [short(draw.choice(["HOT", "I2", "I3"]), start + MINUTE * draw.randint(-5, 320), draw.choice([None, "l1 ", str(k)]))
              for k in range(60)]
    wh = warehouse(spark, tran=moves + moves[:9], pick_event=events + events[:5])

    def at(row: dict) -> dt.datetime:
        return row["end_tran_date"] + (row["end_tran_time"] - dt.datetime(1900, 1, 1))

    expected = set()
    trips = []
    for m in moves:
        if m["tran_type"] == "201" and m["hu_id"] and m["item_number"]:
            arrivals = [at(a) for a in moves if a["tran_type"] != "201" and a["hu_id"] == m["hu_id"] and at(a) >= at(m)
                        and a["location_id_2"] == "ab101"]
            trips.append((m["item_number"], m["hu_id"], at(m), min(arrivals, default=None)))
    for e in events:
        t = e["event_ts"]
        own = [x for x in trips if x[0] == e["item_number"]]
        on_way = {hu for _, hu, pulled, arrived in own if pulled <= t and (arrived is None or arrived > t)}
        coming = min((a for *_, a in own if a and a > t), default=None)
        cause = "ON THE WAY" if on_way else "PULLED LATER" if any(p > t for _, _, p, _ in own) else "NOT PULLED"
        expected.add((e["item_number"], e["label"], t, len(on_way), coming, cause))
    found = exceptions.short_pick_causes(wh).collect()
    assert {(r.item_number, r.label, r.event_ts, r.cartons_on_way, r.next_arrival_at, r.cause) for r in found} == expected
    assert len(found) == len({tuple(e.items()) for e in events})
    assert {r.cause for r in found} >= {"ON THE WAY", "NOT PULLED"}


def test_label_errors_are_solved_closed_or_blocked(spark):
    def log(number: str, minute: int, text: str | None) -> dict:
        return {"order_number": number, "logged_at": AS_OF + MINUTE * minute, "error_text": text}

    rows = [log("A", 0, " rate "), log("A", 5, None), log("A", 6, "RATE"), log("a ", 10, None), log("A", 20, None),
            log("B", 1, "rate"), log("C", 2, "Rate"), log("B", 0, None), log("GONE", 3, "rate"), log("A", 0, "")]
    wh = warehouse(spark, label_log=rows + rows[:4], order=[order("A"), order("B"), order("C", status="packed ")])
    found = {r.error_text: tuple(r)[1:] for r in exceptions.label_error_impact(wh).collect()}
    assert found == {"RATE": (4, 1, 1, 2, 10.0, AS_OF + MINUTE), "": (1, 1, 0, 0, 5.0, None)}


def test_rows_without_a_partner_are_counted_and_set_aside(spark):
    held = [stock("I1", "AA101", None, 1.0), stock("I9", "AA101", None, 1.0), stock("I1", "AA101", None, 1.0, stock_type=7),
            stock("I1", "AA101", None, 1.0, stock_type=8)]
    wh = warehouse(
        spark, order=[order("A")], order_line=[line("a ", 1, "I1", 1.0), line("B", 1, "I1", 1.0), line("B", 2, "I1", 1.0)],
        pick=[pick(7, "A", 1, "i1"), pick(9, "A", 2, "I1")], stock=held + held[1:2], item=[{"item_master_id": 1, "item_number": "I1"}],
        tran=[scan(1, "317", AS_OF, employee_id="wcs"), scan(2, "317", AS_OF), scan(3, "317", AS_OF, order_number="A")],
    )
    found = {r.check_name: tuple(r)[1:] for r in exceptions.extract_integrity_audit(wh).collect()}
    assert len(found) == 11
    assert found["LINE_ORDER"] == (3, 2, 1)
    assert found["PICK_LINE"] == (2, 1, 1)
    assert found["STOCK_ITEM"] == (5, 2, 1)
    assert found["STOCK_PICK"] == (2, 1, 1)
    assert found["SCAN_EMPLOYEE"] == (2, 2, 1)
    assert found["LABEL_PARCEL"] == (0, 0, 0)
    out = tempfile.mkdtemp(prefix="quarantine-")
    for _ in range(2):
        exceptions.write_integrity_quarantine(wh, out)
        aside = {r["check_name"]: r["count"] for r in spark.read.option("mergeSchema", True).parquet(out)
                 .groupBy("check_name").count().collect()}
        assert aside == {name: failed for name, (_, failed, _) in found.items() if failed}


def test_orders_are_counted_at_their_furthest_stage(spark):
    draw = random.Random(4)
    first, last = AS_OF - dt.timedelta(hours=12), AS_OF
    orders, scans, lines = [], [], []
    for k in range(80):
        orders.append(order(f"O{k}", order_date=first + MINUTE * 30 * draw.randint(-4, 26),
                            status=draw.choice(["RELEASED", "RELEASED", "SHIPPED", "CANCELLED"])))
        lines.append(line(f"O{k}", 1, "I1", draw.choice([None, 1.0, 3.0])))
        scans += [scan(len(scans) + n, kind, first + MINUTE * 30 * draw.randint(-6, 30), order_number=f"O{k}")
                  for n, kind in enumerate(["610", "317", "611", "611"]) if draw.random() < 0.6]
    expected = []
    for hour in range(13):
        t = first + dt.timedelta(hours=hour)
        counts, units = [0, 0, 0, 0], 0.0
        for o, row in zip(orders, lines):
            seen = {s["tran_type"] for s in scans if s["order_number"] == o["order_number"]
                    and s["end_tran_date"] + (s["end_tran_time"] - dt.datetime(1900, 1, 1)) <= t}
            diverted = any(s["order_number"] == o["order_number"] and s["tran_type"] == "611" for s in scans)
            if o["status"] == "CANCELLED" or o["order_date"] > t or (o["status"] == "SHIPPED" and not diverted):
                continue
            stage = 3 if "611" in seen else 2 if "317" in seen else 1 if "610" in seen else 0
            counts[stage] += 1
            units += (row["qty"] or 0.0) if stage < 3 else 0.0
        expected.append((t, *counts, units))
    wh = warehouse(spark, order=orders, order_line=lines, tran=scans)
    assert [tuple(r) for r in history.work_in_progress_by_hour(wh, first, last).orderBy("hour_at").collect()] == expected


def test_item_activity_replaces_only_its_days(spark):
    day = dt.datetime(2026, 11, 2, 8)
    out = tempfile.mkdtemp(prefix="activity-")

    def load(when: dt.datetime, qty: float):
        return history.write_item_daily_activity(warehouse(
            spark, order=[order("A", order_date=when)], order_line=[line("A", 1, "I1", qty), line("A", 2, "I1", 1.0), line("B", 1, "I1", 9.0)],
            tran=[scan(1, "700", when, item_number="i1", tran_qty=-2.0)] * 2, pick_event=[short("I1", when)] * 2), out)

    load(day, 1.0)
    load(day + dt.timedelta(days=1), 2.0)
    rows = load(day, 4.0).orderBy("activity_date").collect()
    assert [(r.activity_date.day, r.ordered_units, r.orders, r.adjusted_units, r.short_picks) for r in rows] == [
        (2, 5.0, 1, -2.0, 1), (3, 3.0, 1, -2.0, 1)]


def test_order_history_numbers_events_of_all_sources(spark):
    at = AS_OF - dt.timedelta(hours=1)
    wh = warehouse(
        spark, order=[order("A", order_date=at)], match=[{"order_number": "a ", "matched_date": at, "location_id": "m1 "}] * 2,
        tran=[scan(5, "317", at + MINUTE, order_number="A")] * 2, wave_order=[{"order_number": "A", "wave_id": 3}],
        pick_event=[short("i1", at + MINUTE)], label_log=[{"order_number": "X", "logged_at": at}])
    found = sorted(tuple(r) for r in history.order_event_history(wh).drop("event_day").collect())
    assert found == [
        ("A", 1, at, "wh_match", "MATCHED", "m1 ", None),
        ("A", 2, at, "wh_order", "ORDERED", None, 0.0),
        ("A", 3, at + MINUTE, "wh_tran", "317", "AA101", 1.0),
        ("O1", 1, at + MINUTE, "wh_pick_event", "SHORTPICK", "i1", None),
        ("X", 1, at, "wh_label_log", "LABEL", None, None),
    ]
