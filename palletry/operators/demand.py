"""Demand operators: unit demand per item, order units, forecasts, merged needs, open lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletry.functions import rules
from palletry.functions.time import as_date, date_lit, ts_lit


def item_demand(
    lines: DataFrame,
    picks: DataFrame,
    imports: DataFrame | None = None,
    import_join: str = "left",
    expedited_carriers: tuple[str, ...] = rules.EXPEDITED_CARRIERS,
) -> DataFrame:
    """Unit demand per item over order lines.

    Lines left-join their unit picks on (order, line, item).  A line with no pick
    adds its quantity; each pick row adds one unit, whatever its status.  Each
    import row joined on the order repeats the line (``import_join`` is ``left``
    or ``inner``), exactly as the floor's demand sheet counts it.

    Returns ``item_number, order_qty, picked_qty, expedited_orders``, where
    ``expedited_orders`` counts distinct orders with an import on an
    ``expedited_carriers`` carrier.
    """
    pick_rows = picks.select(
        "order_number", "line_number", "item_number", "pick_id", "picked_quantity"
    )
    rows = lines.select("order_number", "line_number", "item_number", "qty").join(
        pick_rows, ["order_number", "line_number", "item_number"], "left"
    )
    if imports is not None:
        rows = rows.join(imports.select("order_number", F.col("carrier_code").alias("import_carrier")),
                         "order_number", import_join)
    else:
        rows = rows.withColumn("import_carrier", F.lit(None).cast("string"))
    unit = F.when(F.col("pick_id").isNull(), F.col("qty")).otherwise(F.lit(1.0))
    return rows.groupBy("item_number").agg(
        F.coalesce(F.sum(unit), F.lit(0.0)).alias("order_qty"),
        F.coalesce(F.sum("picked_quantity"), F.lit(0.0)).alias("picked_qty"),
        F.count_distinct(
            F.when(F.col("import_carrier").isin(*expedited_carriers), F.col("order_number"))
        ).alias("expedited_orders"),
    )


def order_units(lines: DataFrame) -> DataFrame:
    """Total ordered quantity per order (``units``); aggregated before any join so it never fans out."""
    return lines.groupBy("order_number").agg(F.sum("qty").alias("units"))


def supply_forecast(
    orders: DataFrame,
    lines: DataFrame,
    picks: DataFrame,
    imports: DataFrame,
    as_of: dt.datetime,
    days: int = 7,
    history_days: int = 28,
    bounded_by_as_of: bool = False,
) -> DataFrame:
    """Units per item needed for the next ``days`` from recent e-commerce demand.

    Demand is ``item_demand`` over lines of ECOM orders (any status) dated on or
    after ``date(as_of) - history_days`` (and not after ``as_of`` when
    ``bounded_by_as_of``), with FDE1 imports joined.  ``forecast_qty`` is
    ``ceil(order_qty / history_days * days)``.
    """
    since = as_date(as_of) - dt.timedelta(days=history_days)
    recent = orders.filter((F.col("order_type") == "ECOM") & (F.col("order_date") >= date_lit(since).cast("timestamp_ntz")))
    if bounded_by_as_of:
        recent = recent.filter(F.col("order_date") <= ts_lit(as_of))
    recent_lines = lines.join(recent.select("order_number"), "order_number", "left_semi")
    fde1 = imports.filter(F.col("carrier_code") == "FDE1")
    demand = item_demand(recent_lines, picks, fde1)
    return demand.withColumn(
        "forecast_qty", F.ceil(F.col("order_qty") / F.lit(float(history_days)) * F.lit(float(days))).cast("double")
    )


def merge_needs(requested: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per item, the larger of the summed requested and forecast needs; a missing side counts 0.

    Both inputs have ``item_number, qty``; the result has ``item_number, total_need``.
    """
    both = requested.select("item_number", F.col("qty").alias("requested"), F.lit(0.0).alias("forecast")).unionByName(
        forecast.select("item_number", F.lit(0.0).alias("requested"), F.col("qty").alias("forecast"))
    )
    return both.groupBy("item_number").agg(
        F.greatest(F.coalesce(F.sum("requested"), F.lit(0.0)), F.coalesce(F.sum("forecast"), F.lit(0.0))).alias(
            "total_need"
        )
    )


def unpicked_lines(orders: DataFrame, lines: DataFrame, picks: DataFrame) -> DataFrame:
    """Per (order, item): ordered units, units picked by uncancelled picks, and the units still needed.

    Lines inner-join their uncancelled picks on (order, line, item); lines with
    no such pick drop out.  A pick is one unit: ``order_qty`` counts the picks whose
    line has a quantity, ``picked_qty`` sums the picked quantity.
    """
    live = picks.filter(F.col("status") != "CANCELLED").select(
        "order_number", "line_number", "item_number", "picked_quantity"
    )
    joined = lines.join(orders.select("order_number"), "order_number", "left_semi").join(
        live, ["order_number", "line_number", "item_number"], "inner"
    )
    return (
        joined.groupBy("order_number", "item_number")
        .agg(F.count("qty").cast("double").alias("order_qty"), F.sum("picked_quantity").alias("picked_qty"))
        .withColumn("qty_needed", F.col("order_qty") - F.col("picked_qty"))
    )


def live_order_lines(
    orders: DataFrame,
    lines: DataFrame,
    closed: tuple[str, ...],
    excluded_types: tuple[str, ...],
    keys: tuple[str, ...] = ("order_number",),
) -> DataFrame:
    """Live lines (more ordered than cancelled and back-ordered) of orders outside ``closed`` and ``excluded_types``.

    A NULL status or type fails the ``NOT IN`` test and is left out, as in SQL.
    """
    open_orders = orders.filter(
        ~F.col("status").isin(*closed) & ~F.col("order_type").isin(*excluded_types)
    )
    live = lines.filter(rules.is_live_line())
    return open_orders.join(live.drop(*[c for c in live.columns if c in open_orders.columns and c not in keys]),
                            list(keys), "inner")


def units_by_line(orders: DataFrame, lines: DataFrame, picks: DataFrame) -> DataFrame:
    """Per order line of ``orders``: its quantities beside those of its picks (same order, line and item).

    Lines and picks are stacked and meet in one grouped aggregate on the order's own shuffle, instead of
    an outer join after an aggregate of the picks.  Keeps the columns of ``orders``; adds ``line_number``,
    ``item_number``, ``qty``, ``due_qty`` (less cancelled and back-ordered units), ``pick_rows``,
    ``picked_qty`` and ``live_picked_qty`` (of picks that are not cancelled).  Missing values count as 0;
    picks without a line give no row.
    """
    zero = F.lit(0.0)

    def part(df: DataFrame, **values) -> DataFrame:
        columns = {"_line": F.lit(0), "qty": zero, "due_qty": zero, "pick_rows": F.lit(0), "picked_qty": zero,
                   "live_picked_qty": zero, **values}
        return df.select("order_number", "line_number", "item_number", *[c.alias(n) for n, c in columns.items()])

    picked = F.coalesce("picked_quantity", zero)
    ordered = part(lines, _line=F.lit(1), qty=F.coalesce("qty", zero), due_qty=due_units())
    taken = part(picks, pick_rows=F.lit(1), picked_qty=picked,
                 live_picked_qty=F.when(F.col("status") == "CANCELLED", 0.0).otherwise(picked))
    sums = ("qty", "due_qty", "pick_rows", "picked_qty", "live_picked_qty")
    return (
        ordered.unionByName(taken)
        .join(orders, "order_number")
        .groupBy(*orders.columns, "line_number", "item_number")
        .agg(F.sum("_line").alias("_line"), *[F.sum(c).alias(c) for c in sums])
        .filter("_line > 0")
        .drop("_line")
    )


def due_units() -> Column:
    """A line's units still to deliver when nothing has been picked: ordered less cancelled and back-ordered."""
    zero = F.lit(0.0)
    return F.coalesce("qty", zero) - F.coalesce("cancel_qty", zero) - F.coalesce("bo_qty", zero)
