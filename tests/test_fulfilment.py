"""Fulfilment, wave and forecast reports against plain Python on small tables (every row here is invented)."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from palletry.plans import forecasts, waves
from tests.builders import line, order, pick, stock, warehouse

AS_OF = dt.datetime(2026, 11, 30, 22, 0)
MIDNIGHT = dt.datetime(1900, 1, 1)


def scan(log_id: int, kind: str, at: dt.datetime, **kw) -> dict:
    day = dt.datetime.combine(at.date(), dt.time())
    return {"tran_log_id": log_id, "tran_type": kind, "description": "made-up scan", "end_tran_date": day,
            "end_tran_time": MIDNIGHT + (at - day), "employee_id": "E1", "location_id": "AA101", "tran_qty": 1.0, **kw}


@pytest.mark.parametrize("seed,stretch", [(1, 256), (2, 3), (3, 1), (4, 2)])
def test_cartons_go_to_the_first_wave_that_needs_them(spark, seed, stretch):
    draw = random.Random(seed)
    starts = {w: AS_OF + dt.timedelta(hours=draw.randint(-1, 3)) for w in range(6)}
    orders, lines, members = [], [], []
    for k in range(40):
        number, wave = f"O{k:02d}", draw.choice([None, *starts])
        orders.append(order(number, latest_ship_date=AS_OF + dt.timedelta(hours=k),
                            status=draw.choice(["RELEASED"] * 4 + ["SHIPPED"])))
        lines.append(line(number, 1, draw.choice(["HOT", "HOT", "I1", "I2"]), float(draw.randint(1, 4))))
        members.append({"order_number": number, "wave_id": wave, "first_pick_at": starts.get(wave)})
    face = {"HOT": 3.0, "I1": -2.0, "I2": 0.0}
    staged = {"HOT": 2.0, "I1": 0.0, "I2": -4.0}
    held = [stock(i, "AA101", None, q) for i, q in face.items()] + [stock(i, "CP-1", "LP0", q) for i, q in staged.items()]
    cartons = [(i, f"{b}{n}", f"LP{n}", float(draw.randint(1, 6))) for i in face for n, b in enumerate(["BS-", "RB-"] * 6)]
    held += [stock(*c) for c in cartons]
    held += [stock("HOT", "BS-0", None, 9.0), stock("HOT", "BS-0", "LPX", 0.0), stock("HOT", "SC-1", "LPY", 9.0)]
    wh = warehouse(spark, order=orders, order_line=lines, wave_order=members, stock=held)

    status = {o["order_number"]: o["status"] for o in orders}
    item_of = {r["order_number"]: (r["item_number"], r["qty"]) for r in lines}
    need = defaultdict(float)
    for m in members:
        if m["wave_id"] is not None and m["first_pick_at"] > AS_OF and status[m["order_number"]] != "SHIPPED":
            item, qty = item_of[m["order_number"]]
            need[item, m["first_pick_at"], m["wave_id"]] += qty
    expected = []
    for item in face:
        before = face[item] + staged[item]
        for _, location, carton, qty in sorted(c for c in cartons if c[0] == item):
            total = 0.0
            for _, _, wave in sorted(n for n in need if n[0] == item):
                total += need[item, starts[wave], wave]
                if total > face[item] and total >= before:
                    expected.append((wave, item, total, location, carton, qty))
                    break
            before += qty
    found = waves.replen_wave_release(wh, AS_OF, stretch=stretch).collect()
    assert sorted((r["wave_id"], r["item_number"], r["total_need"], r["location_id"], r["hu_id"], r["actual_qty"])
                  for r in found) == sorted(expected)
    assert len(expected) > 5
    deadlines = [r["ship_deadline"] for r in found]
    assert deadlines == sorted(deadlines)


def test_forecast_replay_matches_a_day_by_day_count(spark):
    draw = random.Random(5)
    first, last = dt.date(2026, 11, 1), dt.date(2026, 11, 12)
    orders, lines = [], []
    demand = defaultdict(float)
    for k in range(120):
        day = first + dt.timedelta(days=draw.randint(-12, 22))
        kind = draw.choice(["ECOM"] * 5 + ["RT"])
        item, qty = draw.choice(["I1", "I2", "I3"]), draw.choice([1.0, 2.0, 0.1, None])
        if item == "I3":
            day = first - dt.timedelta(days=12)
        orders.append(order(f"O{k}", order_date=dt.datetime.combine(day, dt.time(draw.randint(0, 23))), order_type=kind))
        lines.append(line(f"O{k}", 1, item, qty))
        if kind == "ECOM":
            demand[item, day] += round((qty or 0.0) * 1000)
    expected = {}
    for item in ("I1", "I2", "I3"):
        pairs = []
        for n in range((last - first).days + 1):
            d = first + dt.timedelta(days=n)
            past = sum(demand[item, d - dt.timedelta(days=b)] for b in range(1, 11))
            ahead = sum(demand[item, d + dt.timedelta(days=b)] for b in range(5)) / 1000
            pairs.append((math.ceil(past * 5 / 10000), ahead))
        if max(max(p) for p in pairs) > 0:
            expected[item] = (sum(f for f, _ in pairs), sum(a for _, a in pairs),
                              sum(abs(f - a) for f, a in pairs) / len(pairs),
                              sum(f - a for f, a in pairs) / len(pairs), sum(f < a for f, a in pairs))
    found = forecasts.forecast_backtest(warehouse(spark, order=orders, order_line=lines), first, last, days=5,
                                        history_days=10)
    rows = {r["item_number"]: tuple(r)[1:] for r in found.collect()}
    assert set(rows) == set(expected) == {"I1", "I2"}
    for item, values in expected.items():
        assert rows[item] == pytest.approx(values)
