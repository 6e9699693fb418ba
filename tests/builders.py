"""Small made-up warehouse tables for hand-worked cases (every row here is invented for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from palletry.sources.schema import schema_of
from palletry.sources.tables import Warehouse, from_frames

DAY = dt.datetime(2026, 11, 29, 9, 0)


def frame(spark: SparkSession, table: str, rows: list[dict]):
    schema = schema_of(table)
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def warehouse(spark: SparkSession, **tables: list[dict]) -> Warehouse:
    names = {"imports": "wh_import"}
    frames = {}
    for name, rows in tables.items():
        table = names.get(name, f"wh_{name}")
        frames[table] = frame(spark, table, rows)
    if "wh_order" not in frames:
        frames["wh_order"] = frame(spark, "wh_order", [])
    return from_frames(frames)


def order(number: str, **kw) -> dict:
    row = {"order_number": number, "wh_id": "W1", "order_date": DAY, "status": "RELEASED", "order_type": "ECOM",
           "wcs_status": "R", "priority": 3}
    row.update(kw)
    return row


def line(number: str, line_no: int, item: str, qty: float, **kw) -> dict:
    row = {"order_number": number, "wh_id": "W1", "line_number": line_no, "item_number": item, "qty": qty}
    row.update(kw)
    return row


def pick(pick_id: int, number: str, line_no: int, item: str, picked: float = 0.0, **kw) -> dict:
    row = {"pick_id": pick_id, "order_number": number, "line_number": line_no, "item_number": item,
           "status": "RELEASED", "planned_quantity": 1.0, "picked_quantity": picked, "packed_quantity": 0.0}
    row.update(kw)
    return row


def stock(item: str, location: str, hu: str | None, qty: float, status: str = "A", stock_type: int = 0) -> dict:
    return {"item_number": item, "location_id": location, "hu_id": hu, "actual_qty": qty, "status": status,
            "type": stock_type}


def item(number: str, master_id: int = 1, size: str = "M") -> dict:
    return {"item_master_id": master_id, "item_number": number, "style": "ST", "color": "RED", "size": size,
            "description": "made-up item", "variant_id": master_id}


def three_bulk_cartons(item_number: str = "I1") -> list[dict]:
    """Three selling, status A cartons of 5 units at BS-1, BS-2 and BS-3."""
    return [stock(item_number, f"BS-{k}", f"LPN{k}", 5.0) for k in (1, 2, 3)]


def bulk_locations() -> list[dict]:
    return [{"location_id": f"BS-{k}", "type": "M"} for k in (1, 2, 3)] + [{"location_id": "A-1", "type": "M"}]
