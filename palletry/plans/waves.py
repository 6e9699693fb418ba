"""Release waves: what each coming wave needs from bulk before its picking begins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletry.functions import rules
from palletry.functions.codes import starts_any
from palletry.functions.time import ts_lit
from palletry.operators.allocation import rank_cartons
from palletry.operators.demand import units_by_line
from palletry.operators.stock import stock_position
from palletry.sources.tables import Warehouse


def coming_waves(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Open orders of waves whose picking begins after ``as_of``, with the wave's ``first_pick_at``."""
    planned = wh.wave_order.filter(F.col("wave_id").isNotNull())
    starts = planned.groupBy("wave_id").agg(F.min("first_pick_at").alias("first_pick_at")).filter(
        F.col("first_pick_at") > ts_lit(as_of)
    )
    orders = wh.order.filter(~F.col("status").isin(*rules.CLOSED)).select("order_number", "latest_ship_date")
    return planned.select("order_number", "wave_id").join(starts, "wave_id").join(orders, "order_number")


def wave_needs(wh: Warehouse, members: DataFrame) -> DataFrame:
    """Per wave and item, the units still to pick (``wave_need``) and those plus all earlier waves' (``total_need``).

    A line needs one unit per pick, or its quantity when it has no picks, less what has been picked.
    """
    lines = units_by_line(members.select("order_number", "wave_id", "first_pick_at"), wh.order_line, wh.pick)
    units = F.when(F.col("pick_rows") > 0, F.col("pick_rows")).otherwise(F.col("qty")) - F.col("picked_qty")
    needs = lines.groupBy("item_number", "wave_id", "first_pick_at").agg(F.sum(units).alias("wave_need")).filter(
        F.col("wave_need") > 0
    )
    # One row per wave at most, however many orders name the item.
    in_turn = Window.partitionBy("item_number").orderBy("first_pick_at", "wave_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return needs.withColumn("total_need", F.sum("wave_need").over(in_turn))


def replen_wave_release(
    wh: Warehouse,
    as_of: dt.datetime,
    buildings: Sequence[str] = ("BS-", "RB-"),
    stretch: int = 256,
) -> DataFrame:
    """Per coming wave, the bulk cartons that must reach the pick face before its first pick.

    Pick face, staging and then the bulk cartons in location order cover the waves' needs one after the
    other.  A carton belongs to the first wave that the stock before it does not more than cover, provided
    the pick face alone is not enough for that wave; a carton no wave needs is left where it is.

    Waves' needs and cartons lie on one line per item: a wave spans the units between the total need before
    it and its own, a carton stands where the stock before it ends.  The line is cut into stretches of
    ``stretch`` units on which spans and cartons are joined, so that no item is handled by a single task.
    """
    members = coming_waves(wh, as_of)
    deadlines = members.groupBy("wave_id").agg(F.min("latest_ship_date").alias("ship_deadline"))
    needs = wave_needs(wh, members)
    stock = wh.stock.filter(F.col("type") == rules.SELLING)
    cartons = stock.filter(
        starts_any("location_id", buildings) & F.col("hu_id").isNotNull() & (F.col("actual_qty") > 0)
    ).select("item_number", "location_id", "hu_id", "actual_qty")
    position = stock_position(stock, pick_face_status_a=True, staging_digits=True).select(
        "item_number", "pm_qty", "stg_qty"
    )
    ranked = rank_cartons(cartons.join(needs.select("item_number").distinct(), "item_number", "left_semi"))
    before = F.col("pm_qty") + F.col("stg_qty") + F.col("running_total") - F.col("actual_qty")
    # The wave's total need must reach the stock before the carton, and must exceed the pick face.
    exceeded = F.greatest("pm_qty", F.lit(0.0))
    placed = ranked.join(position, "item_number").withColumns(
        {"_reached": before > exceeded, "_at": F.greatest(before, exceeded)}
    )
    before_wave = F.col("total_need") - F.col("wave_need")

    def part(units):
        return F.floor(units / F.lit(float(stretch)))

    spans = needs.withColumns(
        {"_from": before_wave, "_stretch": F.explode(F.sequence(part(before_wave), part(F.col("total_need"))))}
    )
    at = F.col("_at")
    meets = F.when(F.col("_reached"), (F.col("_from") < at) & (at <= F.col("total_need"))).otherwise(
        (F.col("_from") <= at) & (at < F.col("total_need"))
    )
    return (
        placed.withColumn("_stretch", part(at))
        .join(spans, ["item_number", "_stretch"])
        .filter(meets)
        .join(deadlines, "wave_id")
        .orderBy(F.col("ship_deadline").asc_nulls_last(), "wave_id", "item_number", "pull_rank")
        .select("wave_id", "first_pick_at", "ship_deadline", "item_number", "wave_need", "total_need", "pm_qty",
                "stg_qty", "location_id", "hu_id", "actual_qty")
    )
