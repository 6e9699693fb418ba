"""Order status, backlog, expedited cutoff and deadline reports.

These are aggregate reports over the order headers, their lines and the import
feed.  Order units are aggregated per order before any join (so a header joined
to its imports never multiplies its lines), and measures from different tables
are combined with ``unionByName`` + ``groupBy`` instead of chains of outer
joins.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletry.functions import rules
from palletry.functions.codes import quoted_key
from palletry.functions.time import (
    cutoff_window, date_lit, hours_between, in_window, on_days, ts_lit,
)
from palletry.operators.demand import live_order_lines, order_units
from palletry.sinks.tables import read_written, write_dated
from palletry.sources.tables import Warehouse

NOT_RT_RTV_SM = ("RT", "RTV", "SM")
NOT_RT_RTV_SM_TO = ("RT", "RTV", "SM", "TRANSFER ORDER")


def _day(c: str = "order_date"):
    return F.col(c).cast("date")


def _good_imports(wh: Warehouse) -> DataFrame:
    return wh.imports.filter(F.col("import_status") != "E")


# ---------------------------------------------------------------- expedited cutoff


def _expedited_rows(wh: Warehouse, as_of: dt.datetime, carriers: tuple[str, ...]) -> DataFrame:
    """Consumer orders (not SM types) joined to good imports on ``carriers`` inserted in the cutoff window."""
    imports = _good_imports(wh).filter(
        F.col("carrier_code").isin(*carriers) & in_window("inserted_at", cutoff_window(as_of))
    ).select("order_number", F.col("carrier_code").alias("import_carrier_code"))
    orders = wh.order.filter(rules.is_consumer_order() & ~F.col("order_type").startswith("SM"))
    return orders.join(imports, "order_number", "inner")


def expedited_status_counts(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Distinct expedited consumer orders imported in today's cutoff window, per order status."""
    rows = _expedited_rows(wh, as_of, ("FDE1", "1DAY", "DHLEP", "INE"))
    return rows.groupBy("status").agg(F.count_distinct("order_number").alias("order_count"))


def expedited_open_orders(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Expedited consumer orders of the cutoff window still open, one row per matching import."""
    rows = _expedited_rows(wh, as_of, ("FDE1", "1DAY", "DHLEP", "INE")).filter(~F.col("status").isin(*rules.CLOSED))
    return (
        rows.join(order_units(wh.order_line), "order_number", "left")
        .orderBy("order_date")
        .select(
            "order_number", "status", "order_date", F.col("carrier_code").alias("order_carrier_code"),
            "import_carrier_code", "order_type", "units",
        )
    )


def expedited_end_of_day(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """End-of-day count and units of one-day expedited orders of the window, per status (repeats count)."""
    rows = _expedited_rows(wh, as_of, ("FDE1", "1DAY")).filter(~F.col("status").isin("RATEFAIL", "RATING"))
    return (
        rows.join(order_units(wh.order_line), "order_number", "left")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("units").alias("units_sum"))
    )


def expedited_ship_validation(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Where each expedited e-commerce order of the cutoff window stands in packing and shipping.

    Attaches the order's complete shipping label, the parcel, the parcel's last
    pack scan, its ship-lane diverts and jackpot scans, then labels the order
    IN SHIP LANE, IN LOAD, IN PROCESS, RATEFAIL or INVESTIGATE.
    """
    imports = _good_imports(wh).filter(
        F.col("carrier_code").isin("FDE1", "1DAY") & in_window("inserted_at", cutoff_window(as_of))
    ).select("order_number", F.col("carrier_code").alias("import_cc"))
    orders = wh.order.filter((F.col("order_type") == "ECOM") & ~F.col("status").isin("CANCELLED", "SHIPPED"))
    labels = wh.shipment.filter(
        (F.col("label_status") == "COMPLETE") & F.col("suid").isNotNull() & F.col("puid").isNotNull()
    ).select("order_number", "hu_id", "tracking_number")
    parcels = wh.handling_unit.select(
        F.col("control_number").alias("order_number"),
        "hu_id",
        F.col("location_id").alias("hum_current_location"),
        "packed_on",
        F.col("load_id").alias("load_number"),
    )
    log = wh.tran.filter(F.col("tran_type").isin("317", "611")).select(
        "tran_log_id", "tran_type", "order_number", "hu_id", "location_id"
    )
    last_pack = (
        log.filter(F.col("tran_type") == "317")
        .groupBy("order_number", "hu_id")
        .agg(F.max_by("location_id", "tran_log_id").alias("last_pack_location"))
    )
    diverts = log.filter(F.col("tran_type") == "611").withColumn("loc_uc", F.upper("location_id"))
    lanes = (
        diverts.filter(F.col("loc_uc").startswith("SHIP LANE"))
        .groupBy("order_number", "hu_id")
        .agg(F.count_distinct("location_id").alias("ship_lane_tracking"), F.max("location_id").alias("ship_lane_loc"))
    )
    jackpots = (
        diverts.filter(F.col("loc_uc") == "SHIP JACKPOT")
        .groupBy("order_number", "hu_id")
        .agg(F.count_distinct("tran_log_id").alias("shipping_jackpots"))
    )
    keys = ["order_number", "hu_id"]
    status = F.col("order_status")
    validation = (
        F.when((status == "PACKED") & F.col("hum_current_location").startswith("SHIP-") & F.col("load_number").isNull(),
               "IN SHIP LANE")
        .when((status == "PACKED") & (F.col("hum_current_location").startswith("OUT") | F.col("load_number").isNotNull()),
              "IN LOAD")
        .when(status == "RELEASED", "IN PROCESS")
        .when(status == "RATEFAIL", "RATEFAIL")
        .otherwise("INVESTIGATE")
    )
    return (
        orders.join(imports, "order_number", "inner")
        .join(labels, "order_number", "left")
        .join(parcels, keys, "left")
        .join(last_pack, keys, "left")
        .join(lanes, keys, "left")
        .join(jackpots, keys, "left")
        .join(order_units(wh.order_line).withColumnRenamed("units", "ordered_qty"), "order_number", "left")
        .select(
            "order_number", "import_cc", "order_date", "order_type", F.col("status").alias("order_status"),
            "carrier_code", "tracking_number", "ordered_qty", "hum_current_location", "last_pack_location",
            "packed_on",
            F.coalesce(F.col("ship_lane_tracking"), F.lit(0)).cast("bigint").alias("ship_lane_tracking"),
            "ship_lane_loc", "load_number",
            F.lit(None).cast("bigint").alias("error_count"),
            F.coalesce(F.col("shipping_jackpots"), F.lit(0)).cast("bigint").alias("shipping_jackpots"),
        )
        .distinct()
        .withColumn("validation", validation)
        .orderBy(F.col("validation").desc(), F.col("packed_on").asc_nulls_first())
    )


# ---------------------------------------------------------------- deadlines


def _deadline_orders(wh: Warehouse) -> DataFrame:
    return wh.order.filter(~F.col("status").isin(*rules.CLOSED) & ~F.col("order_type").isin(*NOT_RT_RTV_SM))


def sla_queue(wh: Warehouse, limit: int | None = 700_000) -> DataFrame:
    """Open orders by latest ship date (missing first), then priority (highest first), then number.

    A ``limit`` keeps the first rows, as the floor's queue screen does; ``None``
    returns the whole queue.
    """
    queue = (
        _deadline_orders(wh)
        .filter(F.col("status") != "RELEASED")
        .orderBy(F.col("latest_ship_date").asc_nulls_first(), F.col("priority").desc_nulls_last(), "order_number")
        .select("order_number", "order_date", "latest_ship_date", "priority", "status", "carrier_code")
    )
    return queue.limit(limit) if limit is not None else queue


def sla_breach_watch(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Open orders whose latest ship date passed before ``as_of``, with hours late."""
    return (
        _deadline_orders(wh)
        .filter(F.col("latest_ship_date").isNotNull() & (F.col("latest_ship_date") < ts_lit(as_of)))
        .select(
            "order_number", "order_date", "latest_ship_date", "priority", "status", "order_type", "carrier_code",
            hours_between("latest_ship_date", ts_lit(as_of)).alias("hours_late"),
        )
    )


# ---------------------------------------------------------------- backlog


def _open_imported(wh: Warehouse) -> DataFrame:
    """Open orders (not RT, RTV, SM) joined to their good imports: one row per (order, import)."""
    orders = wh.order.filter(~F.col("status").isin(*rules.CLOSED) & ~F.col("order_type").isin(*NOT_RT_RTV_SM))
    imports = _good_imports(wh).select(
        "order_number", F.col("carrier_code").alias("service"), F.col("order_date").alias("import_order_date")
    )
    return orders.select("order_number", "order_date", "status").join(imports, "order_number", "inner")


def backlog_by_service(wh: Warehouse) -> DataFrame:
    """Open e-commerce backlog per order date and shipping service, in orders and units."""
    rows = (
        _open_imported(wh)
        .filter(~F.col("service").isin("INE", "EO", "INS"))
        .select("order_number", "order_date", "service", "import_order_date")
        .distinct()
        .join(order_units(wh.order_line), "order_number", "left")
    )
    return rows.groupBy(_day().alias("order_date"), "service").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("units"), F.lit(0.0)).alias("units")
    )


def backlog_service_pivot(wh: Warehouse) -> DataFrame:
    """Open backlog per order date in standard, one-day and two-day service columns."""
    rows = (
        _open_imported(wh)
        .select("order_number", "order_date", "service", _day("import_order_date").alias("import_day"))
        .distinct()
        .join(order_units(wh.order_line), "order_number", "left")
    )
    service = F.col("service")
    return rows.groupBy(_day().alias("order_date")).agg(
        F.count_if(service.isin("STND", "EO", "INS_PP", "INS_UP")).alias("standard"),
        F.count_if(service.isin("1DAY", "INE_UP", "INE_PP")).alias("one_day"),
        F.count_if(service == "2DAY").alias("two_day"),
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"),
    )


def backlog_by_date_status(wh: Warehouse) -> DataFrame:
    """Open imported orders and units per order date and status; a repeated import counts again."""
    units = order_units(wh.order_line).withColumn("units", F.col("units").cast("bigint"))
    rows = _open_imported(wh).join(units, "order_number", "left")
    return rows.groupBy(_day().alias("order_date"), "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units")
    )


def backlog_total(wh: Warehouse) -> DataFrame:
    """Grand total of open orders and their full ordered units over live lines (joined on order and site)."""
    live = live_order_lines(wh.order, wh.order_line, rules.CLOSED_OR_ERROR, NOT_RT_RTV_SM_TO,
                            keys=("order_number", "wh_id"))
    return live.agg(F.count_distinct("order_number").alias("order_count"), F.sum("qty").alias("total_units"))


def open_lines_by_status(wh: Warehouse) -> DataFrame:
    """Open orders and open line counts per order date and status."""
    live = live_order_lines(wh.order, wh.order_line, rules.CLOSED_OR_ERROR, NOT_RT_RTV_SM)
    return live.groupBy(_day().alias("order_date"), "status").agg(
        F.count_distinct("order_number").alias("order_count"), F.count(F.lit(1)).alias("total_units")
    )


def open_lines_total(wh: Warehouse) -> DataFrame:
    """Grand total of open orders and open lines; equals the sum of ``open_lines_by_status``'s lines."""
    live = live_order_lines(wh.order, wh.order_line, rules.CLOSED_OR_ERROR, NOT_RT_RTV_SM)
    return live.agg(F.count_distinct("order_number").alias("order_count"), F.count(F.lit(1)).alias("total_units"))


def orphan_import_rows(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """E-commerce imports inserted in the last seven days (less a 1,771.2 s grace period) with no order."""
    since = ts_lit(as_of) - F.expr("INTERVAL 7 DAYS")
    until = ts_lit(as_of) - F.expr("INTERVAL 1771.2 SECONDS")
    return (
        wh.imports.filter(
            (F.col("order_type") == "ECOMMERCE ORDER") & (F.col("inserted_at") > since) & (F.col("inserted_at") < until)
        )
        .join(wh.order.select("order_number"), "order_number", "left_anti")
    )


def orphan_imports(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Recent e-commerce imports that never became orders, counted per import order date."""
    return orphan_import_rows(wh, as_of).groupBy(_day().alias("order_date")).agg(
        F.count_distinct("order_number").alias("orphan_orders")
    )


def backlog_daily(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Per order date: open backlog, open social-media orders, all orders received and problem imports."""
    zero_l, zero_d = F.lit(0).cast("bigint"), F.lit(0.0)

    def measures(df: DataFrame, **values) -> DataFrame:
        cols = {"backlog_orders": zero_l, "backlog_units": zero_d, "sm_orders": zero_l, "all_orders": zero_l,
                "problem_orders": zero_l}
        cols.update(values)
        return df.select("order_date", *[c.alias(name) for name, c in cols.items()])

    live = live_order_lines(wh.order, wh.order_line, rules.CLOSED_OR_ERROR, NOT_RT_RTV_SM_TO)
    backlog = live.groupBy(_day().alias("order_date")).agg(
        F.count_distinct("order_number").alias("n"), F.sum("qty").alias("u")
    )
    sm = (
        wh.order.filter((F.col("order_type") == "SM") & ~F.col("status").isin(*rules.CLOSED_OR_ERROR))
        .groupBy(_day().alias("order_date"))
        .agg(F.count_distinct("order_number").alias("n"))
    )
    received = (
        wh.order.filter(~F.col("order_type").isin("RT", "RTV", "TRANSFER ORDER"))
        .groupBy(_day().alias("order_date"))
        .agg(F.count_distinct("order_number").alias("n"))
    )
    problems = orphan_imports(wh, as_of).withColumnRenamed("orphan_orders", "n")
    combined = (
        measures(backlog, backlog_orders=F.col("n"), backlog_units=F.coalesce(F.col("u"), zero_d))
        .unionByName(measures(sm, sm_orders=F.col("n")))
        .unionByName(measures(received, all_orders=F.col("n")))
        .unionByName(measures(problems, problem_orders=F.col("n")))
    )
    return (
        combined.groupBy("order_date")
        .agg(*[F.sum(c).alias(c) for c in ("backlog_orders", "backlog_units", "sm_orders", "all_orders",
                                             "problem_orders")])
        .filter(((F.col("backlog_orders") > 0) | (F.col("sm_orders") > 0)) & (F.col("all_orders") > 0))
        .orderBy("order_date")
    )


# ---------------------------------------------------------------- one order date


def day_status_summary(wh: Warehouse, order_date: dt.date | str) -> DataFrame:
    """One day's imported consumer orders that have lines: distinct orders and line units per status."""
    day = date_lit(order_date)
    orders = wh.order.filter(
        on_days("order_date", order_date) & ~F.col("order_number").startswith("SO") & ~F.col("order_type").isin(*NOT_RT_RTV_SM_TO)
    ).select("order_number", "status")
    rows = orders.join(_good_imports(wh).select("order_number"), "order_number").join(
        wh.order_line.select("order_number", "qty"), "order_number"
    )
    return rows.groupBy("status").agg(
        F.count_distinct("order_number").alias("order_count"), F.sum("qty").alias("pick_qty")
    ).select(day.alias("order_date"), "order_count", "pick_qty", "status")


def _counted(rows: DataFrame, *columns: str) -> DataFrame:
    """Per order and value of ``columns``, how many rows hold it (``times``)."""
    return rows.groupBy("order_number", *columns).agg(F.count(F.lit(1)).alias("times"))


def day_order_detail(wh: Warehouse, order_date: dt.date | str) -> DataFrame:
    """Each open imported consumer order of one day: units, carriers, latest conveyor match and control status.

    The floor's sheet joins an order's lines to its good imports and its conveyor matches, and shows the rows
    of the latest match; of different imports, that with the first carrier and type.  A repeated import or
    match repeats the units, so ``pick_qty`` is the order's units times the number of such imports and
    matches, which are counted rather than joined.
    """
    orders = wh.order.filter(
        on_days("order_date", order_date) & ~F.col("order_number").startswith("SO") & ~F.col("order_type").isin(*NOT_RT_RTV_SM_TO)
        & ~F.col("status").isin(*rules.CLOSED)
    )
    numbers = orders.select("order_number")
    imports = (
        _counted(_good_imports(wh).join(numbers, "order_number", "left_semi"), "carrier_code", "order_type")
        .groupBy("order_number")
        .agg(F.min(F.struct("carrier_code", "order_type", "times")).alias("shown"))
        .select("order_number", F.col("shown.carrier_code").alias("import_carrier_code"),
                F.col("shown.order_type").alias("import_order_type"), F.col("shown.times").alias("imported"))
    )
    matches = (
        _counted(wh.match.join(numbers, "order_number", "left_semi"), "matched_date")
        .groupBy("order_number")
        .agg(F.max(F.struct("matched_date", "times")).alias("latest"))
        .select("order_number", "latest.matched_date", F.col("latest.times").alias("matched"))
    )
    units = order_units(wh.order_line.join(numbers, "order_number", "left_semi"))
    qty = F.col("pick_qty")
    wcs = F.col("wcs_status")
    control = (
        F.when(wcs == "A", "Prioritized")
        .when(wcs == "R", "Released")
        .when(wcs == "S", "Sorter Chute")
        .when(wcs == "P", "Problem Res")
        .when(wcs == "C", "Complete")
        .when((wcs == "M") & (qty > 1), "Matching")
        .when((wcs == "M") & (qty <= 1), "Complete")
    )
    return (
        orders.join(imports, "order_number", "inner")
        .join(units, "order_number", "left")
        .join(matches, "order_number", "left")
        .withColumn("pick_qty", F.col("units") * F.col("imported") * F.coalesce("matched", F.lit(1)))
        .withColumns(
            {
                "quoted_key": quoted_key("order_number"),
                "comma_key": F.concat(F.col("order_number"), F.lit(",")),
                "control_status": control,
                "single_multi": F.when(qty == 1, "Single").otherwise("Multi"),
            }
        )
        .orderBy(F.col("matched_date").desc_nulls_last(), "order_number")
        .select(
            "order_number", "pick_qty", "status", "order_date", F.col("carrier_code").alias("order_carrier_code"),
            "import_carrier_code", "matched_date", F.col("import_order_type").alias("order_type"), "quoted_key",
            "comma_key", "control_status", "single_multi",
        )
    )


def order_number_range(wh: Warehouse, order_date: dt.date | str) -> DataFrame:
    """First and last consumer order number of one day among unfinished orders, to bound a wave."""
    number = F.upper(F.col("order_number"))
    orders = wh.order.filter(
        on_days("order_date", order_date)
        & ~(number.contains("RTV") | number.contains("TO") | number.contains("SO"))
        & ~F.col("status").isin("SHIPPED", "CANCELLED", "PACKED", "ERROR", "PROCESSING", "SHIPPING")
    )
    return orders.agg(
        F.min(F.trim("order_number")).alias("first_order_number"),
        F.max(F.trim("order_number")).alias("last_order_number"),
    )


def wrong_order_type(wh: Warehouse) -> DataFrame:
    """Unfinished orders whose type is none the floor handles; the type is shown as stored."""
    raw_type = wh.raw_order.select("order_number", F.col("order_type").alias("stored_type"))
    orders = wh.order.filter(
        ~F.col("status").isin("SHIPPED", "PACKED", "CANCELLED", "SHIPPING")
        & ~F.col("order_type").isin("ECOM", "EMP", "RTV", "RT", "SM")
    )
    return (
        orders.join(raw_type.withColumn("order_number", F.upper(F.rtrim("order_number"))), "order_number", "inner")
        .withColumn("quoted_key", quoted_key("order_number"))
        .orderBy("stored_type", "order_number")
        .select("order_number", "order_date", F.col("stored_type").alias("order_type"), "status", "quoted_key")
    )


# ---------------------------------------------------------------- retail store orders


def retail_progress(wh: Warehouse) -> DataFrame:
    """Released or imported retail store orders: ordered units against matched and picked units.

    Each match scan (type 610) joins the order's picks of its item; a scan
    contributes its pick count and picked quantity once.  Scans group per order
    and picked quantity, so an order can give several rows.
    """
    orders = wh.order.filter((F.col("order_type") == "RT") & F.col("status").isin("RELEASED", "IMPORTED"))
    totals = (
        orders.select("order_number", "order_date", "order_type", "ship_to_name", "status")
        .join(wh.order_line.filter(rules.is_live_line()).select("order_number", "qty"), "order_number", "inner")
        .groupBy("order_number", "order_date", "order_type", "ship_to_name", "status")
        .agg(F.sum("qty").alias("total_qty"))
    )
    scans = (
        wh.tran.filter(F.col("tran_type") == "610")
        .select("tran_log_id", "order_number", "item_number")
        .dropDuplicates(["tran_log_id"])
        .join(orders.select("order_number"), "order_number", "left_semi")
    )
    picks = wh.pick.select("order_number", "item_number", "picked_quantity")
    per_scan = (
        scans.join(picks, ["order_number", "item_number"], "left")
        .groupBy("order_number", "tran_log_id")
        .agg(F.sum("picked_quantity").alias("scan_picked"))
    )
    groups = per_scan.groupBy("order_number", "scan_picked").agg(
        F.sum("scan_picked").alias("picked_qty"), F.count(F.lit(1)).alias("matched_qty")
    )
    complete = (F.col("total_qty") == F.col("picked_qty")) & (F.col("picked_qty") == F.col("matched_qty"))
    return (
        totals.join(groups, "order_number", "left")
        .withColumn(
            "progress",
            F.when(complete, "Complete").when(F.col("status") == "IMPORTED", "Not Started").otherwise("In Process"),
        )
        .orderBy(_day(), "status")
        .select(
            "order_date", "order_type", "order_number", "ship_to_name", "total_qty", "picked_qty", "matched_qty",
            "status", "progress",
        )
    )


def retail_summary(wh: Warehouse) -> DataFrame:
    """Open retail store orders and live units per status."""
    closed = rules.CLOSED + ("PICKED",)
    orders = wh.order.filter((F.col("order_type") == "RT") & ~F.col("status").isin(*closed))
    live = wh.order_line.filter(rules.is_live_line()).select("order_number", "qty")
    return (
        orders.join(live, "order_number", "inner")
        .groupBy("status", "order_type")
        .agg(F.count_distinct("order_number").alias("order_count"), F.sum("qty").alias("qty"))
    )


# ---------------------------------------------------------------- import feed


def imports_by_hour(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Orders and units imported today per hour of the day in which the lines arrived, latest hour first.

    Takes the lines of orders with a processed import (status P) on ``as_of``'s date.  A header usually comes
    minutes before its lines, so an order can count in two hours; repeated headers and exact copies of a line
    add nothing.
    """
    today = wh.imports.filter((F.col("import_status") == "P") & on_days("inserted_at", as_of))
    lines = wh.import_line.join(today.select("order_number"), "order_number", "left_semi").distinct()
    return (
        lines.groupBy(F.hour("inserted_at").alias("hour"))
        .agg(F.count_distinct("order_number").alias("orders_imported"), F.sum("qty").alias("units_imported"))
        .orderBy(F.col("hour").desc())
    )


def import_reconciliation(wh: Warehouse) -> DataFrame:
    """Per import date: imports, exact repeats, orphans, errors, re-imported orders, orders with no import."""
    imports = wh.imports.withColumn("import_date", _day())
    counted = imports.groupBy(*wh.imports.columns, "import_date").agg(F.count(F.lit(1)).alias("copies"))
    orders = wh.order.select("order_number")
    per_row = counted.groupBy("import_date").agg(
        F.sum("copies").alias("imports"),
        F.sum(F.col("copies") - 1).alias("exact_repeats"),
        F.sum(F.when(F.col("import_status") == "E", F.col("copies")).otherwise(0)).alias("errors"),
    )
    orphans = (
        imports.select("import_date", "order_number")
        .join(orders, "order_number", "left_anti")
        .groupBy("import_date")
        .agg(F.count_distinct("order_number").alias("orphans"))
    )
    # Variants are first counted per (order, day), so the window over an order
    # sees at most one row per day even when one order was imported very often.
    per_day = counted.groupBy("order_number", "import_date").agg(F.count(F.lit(1)).alias("day_variants"))
    variants = Window.partitionBy("order_number")
    reimported = (
        per_day.select("import_date", "order_number", F.sum("day_variants").over(variants).alias("variants"))
        .filter(F.col("variants") > 1)
        .groupBy("import_date")
        .agg(F.count_distinct("order_number").alias("reimported_orders"))
    )
    without = (
        wh.order.filter(~F.col("order_type").isin("TRANSFER ORDER") | F.col("order_type").isNull())
        .select("order_number", _day().alias("import_date"))
        .join(wh.imports.select("order_number"), "order_number", "left_anti")
        .groupBy("import_date")
        .agg(F.count(F.lit(1)).alias("orders_without_import"))
    )
    names = ("imports", "exact_repeats", "orphans", "errors", "reimported_orders", "orders_without_import")

    def widen(df: DataFrame) -> DataFrame:
        return df.select("import_date", *[
            (F.col(n) if n in df.columns else F.lit(0)).cast("bigint").alias(n) for n in names
        ])

    combined = widen(per_row).unionByName(widen(orphans)).unionByName(widen(reimported)).unionByName(widen(without))
    return combined.groupBy("import_date").agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def import_quarantine(wh: Warehouse) -> DataFrame:
    """Import rows that cannot be loaded as they are: orphans (no order of that number) and errors (status E).

    Every such row is kept, copies included, with ``import_date`` and a
    ``reason`` of ``orphan``, ``error`` or ``orphan, error``.
    """
    known = wh.order.select("order_number").distinct().withColumn("_known", F.lit(True))
    flagged = wh.imports.join(known, "order_number", "left").withColumn("import_date", _day())
    reason = F.concat_ws(
        ", ",
        F.when(F.col("_known").isNull(), F.lit("orphan")),
        F.when(F.col("import_status") == "E", F.lit("error")),
    )
    return (
        flagged.filter(F.col("_known").isNull() | (F.col("import_status") == "E"))
        .withColumn("reason", reason)
        .select(*wh.imports.columns, "import_date", "reason")
    )


def write_import_reconciliation(wh: Warehouse, path: str) -> DataFrame:
    """Write ``<path>/daily`` (the reconciliation per import date) and ``<path>/quarantine``; returns the daily table.

    Both are partitioned by import date and replace only the dates present in
    this run's imports and orders, so re-running a day or loading a late day
    leaves the other days untouched.
    """
    daily = import_reconciliation(wh)
    write_dated(daily, os.path.join(path, "daily"), ["import_date"])
    write_dated(import_quarantine(wh), os.path.join(path, "quarantine"), ["import_date"])
    return read_written(daily, os.path.join(path, "daily"))
