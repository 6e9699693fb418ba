"""Histories that many questions share: events per order, activity per item and day, work in progress per hour.

Each stacks its sources as rows of one shape and aggregates or numbers them once, so that a new source is one
more branch and no join.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palletry.functions.codes import code, key
from palletry.functions.time import minutes_between, scan_time, ts_lit
from palletry.plans.exceptions import short_picks
from palletry.sinks.tables import read_written, write_dated
from palletry.sources.tables import Warehouse


# ---------------------------------------------------------------- orders


def _order_events(raw: dict[str, DataFrame]) -> DataFrame:
    """Every dated event of every source; details stay as stored."""
    # Per source: its rows without copies, then event, time and detail.
    sources = {
        "wh_order": (F.lit("ORDERED"), F.col("order_date"), F.lit(None).cast("string")),
        "wh_import": (F.lit("IMPORTED"), F.col("inserted_at"), F.col("import_status")),
        "wh_wave_order": (F.lit("WAVED"), F.col("created_at"), F.col("wave_id").cast("string")),
        "wh_label_log": (F.lit("LABEL"), F.col("logged_at"), F.col("error_text")),
        "wh_pick_event": (code("event_type"), F.col("event_ts"), F.col("item_number")),
        "wh_match": (F.lit("MATCHED"), F.col("matched_date"), F.col("location_id")),
        "wh_tran": (code("tran_type"), scan_time(), F.col("location_id")),
    }
    parts = []
    for table, (event, at, detail) in sources.items():
        named = raw[table].filter(F.col("order_number").isNotNull())
        rows = named.dropDuplicates(["tran_log_id"]) if table == "wh_tran" else named.distinct()
        parts.append(rows.select(key("order_number").alias("order_number"), F.lit(table).alias("source"),
                                 event.alias("event"), at.alias("event_at"), detail.alias("detail")))
    return reduce(DataFrame.unionByName, parts).filter(F.col("event_at").isNotNull())


def order_event_history(wh: Warehouse) -> DataFrame:
    """One dated history per order from all feeds and logs, orders unknown to the order table included.

    Exact copies of a row count once, and details are shown as stored.  ``step`` numbers an order's events by time,
    then source, event and detail.
    """
    in_turn = Window.partitionBy("order_number").orderBy("event_at", "source", "event", "detail")
    return _order_events(wh.raw).select(
        "order_number", F.row_number().over(in_turn).alias("step"), "event_at", F.col("event_at").cast("date").alias("event_day"),
        "source", "event", "detail", minutes_between(F.lag("event_at").over(in_turn), "event_at").alias("minutes_since_previous"),
    )


def write_order_event_history(wh: Warehouse, path: str) -> DataFrame:
    """Write the history to ``path``, partitioned by event day, in place of the last one."""
    history = order_event_history(wh)
    history.write.mode("overwrite").partitionBy("event_day").parquet(path)
    return read_written(history, path)


# ---------------------------------------------------------------- items

ITEM_MEASURES = ("ordered_units", "orders", "matched_units", "packed_units", "pulled_units", "dropped_units",
                 "received_units", "adjusted_units", "short_picks")
# The log's transaction types that count units of an item.
UNIT_SCANS = {"610": "matched_units", "317": "packed_units", "201": "pulled_units", "202": "dropped_units",
              "101": "received_units", "700": "adjusted_units"}


def item_daily_activity(wh: Warehouse) -> DataFrame:
    """Units of every item ordered, matched, packed, moved, received, adjusted and short on every day.

    Forecasts, slotting and supply reports read this table instead of the logs.  Copies of log and event rows
    count once; a day with a row but no units is kept.
    """
    def part(df: DataFrame, day: Column, **values: Column) -> DataFrame:
        return df.select("item_number", day.cast("date").alias("activity_date"),
                         *[F.coalesce(values.get(m, F.lit(0.0)), F.lit(0.0)).alias(m) for m in ITEM_MEASURES])

    dated = wh.order_line.join(wh.order.select("order_number", "order_date"), "order_number")
    # An order that names the item on several lines is one order.
    ordered = dated.groupBy("item_number", "order_date", "order_number").agg(F.sum("qty").alias("qty"))
    scans = wh.tran.filter(F.col("tran_type").isin(*UNIT_SCANS) & F.col("item_number").isNotNull()).dropDuplicates(["tran_log_id"])
    moved = {m: F.when(F.col("tran_type") == t, F.col("tran_qty")) for t, m in UNIT_SCANS.items()}
    rows = (
        part(ordered, F.col("order_date"), ordered_units=F.col("qty"), orders=F.lit(1.0))
        .unionByName(part(scans, scan_time(), **moved))
        .unionByName(part(short_picks(wh), F.col("event_ts"), short_picks=F.lit(1.0)))
    )
    counts = {"orders", "short_picks"}
    return rows.groupBy("item_number", "activity_date").agg(
        *[F.sum(m).cast("bigint" if m in counts else "double").alias(m) for m in ITEM_MEASURES])


def write_item_daily_activity(wh: Warehouse, path: str) -> DataFrame:
    """Write the activity table to ``path``, partitioned by day; only the days in ``wh`` are replaced."""
    activity = item_daily_activity(wh)
    write_dated(activity, path, ["activity_date"])
    return read_written(activity, path)


# ---------------------------------------------------------------- hours


def work_in_progress_by_hour(wh: Warehouse, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Orders waiting in each stage at every full hour from ``first`` to ``last``, and the units not yet gone.

    An order counts from its order date on at the furthest stage it has reached: to match, to pack once matched
    (610), to ship once packed (317), gone once diverted (611), whatever it skipped.  Cancelled orders, and
    shipped ones without a divert, are left out, as nothing says when they ended.  Orders become changes at the
    hours where they move on; these are summed per hour, and only the hours are run through in order.
    """
    kind = F.col("tran_type")
    reached = wh.tran.filter(kind.isin("610", "317", "611") & F.col("order_number").isNotNull()).groupBy("order_number").agg(
        *[F.min(F.when(kind == t, scan_time())).alias(c) for t, c in (("610", "matched"), ("317", "packed"), ("611", "gone"))])
    units = wh.order_line.groupBy("order_number").agg(F.sum("qty").alias("units"))
    orders = wh.order.filter(F.col("status") != "CANCELLED").select("order_number", "order_date", "status").join(
        reached, "order_number", "left").filter((F.col("status") != "SHIPPED") | F.col("gone").isNotNull()).join(
        units, "order_number", "left")

    never = (last - first) // dt.timedelta(hours=1) + 1

    def hour_of(c: str) -> Column:
        """The first hour, counted from ``first``, at which ``c`` has come."""
        hours = F.ceil(F.timestamp_diff("MICROSECOND", ts_lit(first), F.col(c)) / 3_600_000_000)
        return F.when(F.col(c).isNull(), never).otherwise(F.greatest(hours, F.lit(0))).cast("int")

    # A stage is left when a later one is reached, and none begins before the order does.
    hours = orders.select(hour_of("order_date").alias("start"), hour_of("matched").alias("m"), hour_of("packed").alias("p"),
                          hour_of("gone").alias("g"), F.coalesce("units", F.lit(0.0)).alias("units"))
    hours = hours.withColumn("g", F.greatest("start", "g")).withColumn("p", F.least(F.greatest("start", "p"), "g"))
    hours = hours.withColumn("m", F.least(F.greatest("start", "m"), "p"))
    stages = ("to_match", "to_pack", "to_ship", "gone")

    def change(hour: str, into: int, units: Column) -> Column:
        """An order that enters stage ``into`` and leaves the one before it."""
        moves = [F.lit(1 if k == into else -1 if k == into - 1 else 0).alias(s) for k, s in enumerate(stages)]
        return F.struct(F.col(hour).alias("hour"), *moves, units.alias("open_units"))

    zero = F.lit(0.0)
    changes = hours.select(F.inline(F.array(change("start", 0, F.col("units")), change("m", 1, zero), change("p", 2, zero),
                                            change("g", 3, -F.col("units")))))
    grid = wh.spark.range(never).select(F.col("id").cast("int").alias("hour"), *[F.lit(0).alias(s) for s in stages],
                                        zero.alias("open_units"))
    measures = (*stages, "open_units")
    per_hour = changes.filter(F.col("hour") < never).unionByName(grid).groupBy("hour").agg(*[F.sum(m).alias(m) for m in measures])
    so_far = Window.orderBy("hour")
    return per_hour.select(
        (ts_lit(first) + F.make_dt_interval(hours=F.col("hour"))).alias("hour_at"), *[F.sum(m).over(so_far).alias(m) for m in measures])
