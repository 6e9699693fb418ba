"""How good the supply forecast is: the days-of-supply rule replayed on past days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletry.functions.time import as_date, date_lit, on_days
from palletry.sources.tables import Warehouse

# Quantities are counted in thousandths of a unit, so that sums over sliding windows stay exact.
PER_UNIT = 1000


def daily_demand(wh: Warehouse, first: dt.date, last: dt.date) -> DataFrame:
    """E-commerce demand per item and order day from ``first`` to ``last`` (``amount`` in thousandths of a unit)."""
    orders = wh.order.filter((F.col("order_type") == "ECOM") & on_days("order_date", first, last)).select(
        "order_number", F.col("order_date").cast("date").alias("day")
    )
    amount = F.round(F.coalesce("qty", F.lit(0.0)) * PER_UNIT).cast("bigint")
    return wh.order_line.join(orders, "order_number").groupBy("item_number", "day").agg(F.sum(amount).alias("amount"))


def forecast_backtest(
    wh: Warehouse,
    first_day: dt.date | str,
    last_day: dt.date | str,
    days: int = 7,
    history_days: int = 28,
) -> DataFrame:
    """Per item, how far the days-of-supply forecast was from the units then ordered.

    On every day from ``first_day`` to ``last_day`` the forecast is the demand of the ``history_days`` before
    it, scaled to ``days`` and rounded up; it is compared with the units ordered on that and the following
    days.  A day's demand enters and leaves both windows on known days, so each item is followed through
    those changes: between two of them forecast and actual stay the same, and days without demand cost nothing.
    """
    first, last = as_date(first_day), as_date(last_day)
    demand = daily_demand(wh, first - dt.timedelta(days=history_days), last + dt.timedelta(days=days - 1))
    day, amount = F.col("day"), F.col("amount")
    none = F.lit(0).cast("bigint")

    def change(at, past, ahead):
        return F.struct(at.alias("day"), past.alias("past"), ahead.alias("ahead"))

    changes = (
        demand.select("item_number", F.inline(F.array(
            change(F.date_sub(day, days - 1), none, amount),
            change(F.date_add(day, 1), amount, -amount),
            change(F.date_add(day, history_days + 1), -amount, none),
        )))
        .filter(day <= date_lit(last))
        .groupBy("item_number", F.greatest(day, date_lit(first)).alias("day"))
        .agg(F.sum("past").alias("past"), F.sum("ahead").alias("ahead"))
    )
    # At most one row per day of the period and item.
    in_turn = Window.partitionBy("item_number").orderBy("day")
    steady = changes.select(
        "item_number",
        F.datediff(F.lead("day", 1).over(in_turn), day).alias("known_length"),
        F.datediff(date_lit(last), day).alias("days_to_last"),
        F.sum("past").over(in_turn).alias("past"),
        (F.sum("ahead").over(in_turn) / PER_UNIT).alias("actual"),
    ).withColumns({"scaled": F.col("past") * days, "length": F.coalesce("known_length", F.col("days_to_last") + 1)})
    whole = history_days * PER_UNIT
    forecast = F.when(F.col("scaled") > 0, F.expr(f"(scaled + {whole - 1}) div {whole}")).otherwise(
        F.expr(f"scaled div {whole}")
    )
    gap, length = F.col("forecast") - F.col("actual"), F.col("length")
    period = float((last - first).days + 1)
    return (
        steady.withColumn("forecast", forecast.cast("double"))
        .groupBy("item_number")
        .agg(
            F.sum(F.col("forecast") * length).alias("forecast_units"),
            F.sum(F.col("actual") * length).alias("actual_units"),
            (F.sum(F.abs(gap) * length) / period).alias("mean_abs_error"),
            (F.sum(gap * length) / period).alias("bias"),
            F.coalesce(F.sum(F.when(gap < 0, length)), F.lit(0)).cast("bigint").alias("short_days"),
            F.max(F.greatest("forecast", "actual")).alias("_most"),
        )
        .filter(F.col("_most") > 0)
        .drop("_most")
    )
