"""Picking, labelling and consolidation reports over unit picks.

Unit picks are the finest grain of the floor (one row per unit).  Lookups
take their keys as a DataFrame and apply them with semi joins, so the same code
serves a one-order lookup and a bulk audit; Catalyst broadcasts a small key list
by its measured size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletry.functions import rules
from palletry.functions.codes import quoted_key, starts_any
from palletry.functions.time import after_day, on_days
from palletry.operators.allocation import first_per_key, ordered_running
from palletry.operators.stock import committed_stock
from palletry.sources.tables import Warehouse


def _keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.upper(F.rtrim(F.col(column))).alias(column)).filter(F.col(column).isNotNull()).distinct()


# ---------------------------------------------------------------- manual pick lists


def _first_face_rows(wh: Warehouse) -> DataFrame:
    """Per item, the first status A, positive stock row at a pick face (any stock type).

    Ranking stock per item before meeting the picks keeps the join one-to-one.
    """
    face = wh.stock.filter((F.col("status") == "A") & (F.col("actual_qty") > 0) & rules.is_pick_face()).select(
        "item_number", "location_id", "hu_id", "actual_qty"
    )
    return first_per_key(face, ["item_number"], ["location_id", "hu_id", "actual_qty"])


def _manual_pick(wh: Warehouse, orders: DataFrame) -> DataFrame:
    picks = wh.pick.filter(F.col("ilpn").isNotNull() & (F.col("status") != "CANCELLED")).join(
        orders.select("order_number", F.col("order_date").cast("date").alias("order_date")), "order_number", "inner"
    )
    return picks.join(_first_face_rows(wh), "item_number", "inner").select(
        "order_date", "order_number", "hu_id", "location_id", "pick_id", "item_number", "ilpn", "status",
        "planned_quantity", "actual_qty",
    )


def manual_pick_by_date(wh: Warehouse, order_date: dt.date | str) -> DataFrame:
    """Manual pick list of one order date: each labelled open unit pick with the first pick face holding its item."""
    orders = wh.order.filter(
        on_days("order_date", order_date)
        & ~F.col("status").isin("SHIPPED", "PACKED", "CANCELLED", "LOADED", "S")
        & ~starts_any("order_number", ("RTV", "TO", "SO"))
    )
    return _manual_pick(wh, orders)


def manual_pick_by_order(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Manual pick list of the listed orders, whatever their date, packed orders included; by location."""
    listed = wh.order.join(_keys(orders, "order_number"), "order_number", "left_semi").filter(
        ~F.col("status").isin("SHIPPED", "CANCELLED", "LOADED", "S") & ~starts_any("order_number", ("RTV", "TO", "SO"))
    )
    return _manual_pick(wh, listed).orderBy("location_id", "pick_id")


# ---------------------------------------------------------------- consolidation


def _located_stock(wh: Warehouse) -> DataFrame:
    return wh.stock.join(
        wh.location.select("location_id", F.col("type").alias("loc_type")), "location_id", "left"
    )


def _planned(wh: Warehouse, orders: DataFrame) -> DataFrame:
    return (
        wh.pick.filter(F.col("status") != "CANCELLED")
        .join(orders.select("order_number"), "order_number", "left_semi")
        .groupBy("order_number")
        .agg(F.sum("planned_quantity").alias("planned_qty"))
    )


def consolidation_status(wh: Warehouse) -> DataFrame:
    """Per open order: planned units against units waiting at the put wall and in other marry-up locations."""
    orders = wh.order.filter(~F.col("status").isin("CANCELLED", "SHIPPED", "PACKED"))
    staged = orders.filter(~F.col("status").isin("PROCESSING", "SHIPPING")).select("order_number")
    picks = wh.pick.join(staged, "order_number", "left_semi")
    stock = _located_stock(wh)
    tm = committed_stock(picks, stock, F.col("location_id").startswith("PRS")).select(
        "order_number", F.col("qty").alias("tm_qty"), F.col("max_location").alias("tm_location"),
        F.col("max_hu_id").alias("tm_tote"),
    )
    other = committed_stock(
        picks.filter(~F.col("order_number").startswith("RTV")), stock,
        (F.col("loc_type") == "E") & ~F.col("location_id").startswith("PRS"),
    ).select(
        "order_number", F.col("qty").alias("other_qty"), F.col("max_location").alias("mu_location_max"),
        F.col("min_location").alias("mu_location_min"),
    )
    return (
        _planned(wh, orders)
        .join(orders.select("order_number", F.col("order_date").cast("date").alias("order_date")), "order_number")
        .join(tm, "order_number", "left")
        .join(other, "order_number", "left")
        .orderBy(F.col("tm_location").desc_nulls_last(), "order_number")
        .select("order_date", "order_number", "planned_qty", "tm_qty", "tm_location", "tm_tote", "other_qty",
                "mu_location_max", "mu_location_min")
    )


def consolidation_scanned(wh: Warehouse, after_date: dt.date | str) -> DataFrame:
    """Orders dated after ``after_date`` with units at the put wall: planned against waiting units."""
    orders = wh.order.filter(
        ~F.col("status").isin("CANCELLED", "SHIPPED", "PACKED")
        & after_day("order_date", after_date)
    )
    picks = wh.pick.join(orders.select("order_number"), "order_number", "left_semi")
    tm = committed_stock(picks, wh.stock, F.col("location_id").startswith("PRS"))
    return (
        _planned(wh, orders)
        .join(tm, "order_number", "inner")
        .filter(F.col("qty") > 0)
        .join(orders.select("order_number", F.col("order_date").cast("date").alias("order_date")), "order_number")
        .orderBy("max_location", "order_number")
        .select("order_number", "planned_qty", F.col("qty").alias("tm_qty"), F.col("max_location").alias("tm_location"),
                F.col("max_hu_id").alias("tm_tote"), "order_date")
    )


# ---------------------------------------------------------------- labels


def sequence_labels(picks: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Numbers the picks that share ``keys`` from 1, by item then pick id (``duplicates``).

    Numbering runs per (keys, item, block of pick ids), so an order with a great
    many unlabelled picks is spread over many tasks (see ``ordered_running``).
    """
    coarse = F.struct(F.col("item_number"), F.floor(F.col("pick_id") / F.lit(4096)))
    order = [F.col("item_number").asc_nulls_first(), F.col("pick_id").asc_nulls_first()]
    return ordered_running(picks, list(keys), coarse, order, rank_col="duplicates")


def _with_order(wh: Warehouse, picks: DataFrame) -> DataFrame:
    orders = wh.order.select(
        "order_number", F.col("order_date").cast("date").alias("order_date"), F.col("status").alias("order_status"),
        "carrier_code",
    )
    return picks.join(orders, "order_number", "inner")


PICK_COLUMNS = ("order_date", "order_status", "order_number", "item_number", "status", "container_id", "ilpn",
                "pick_id", "duplicates")


def picks_by_label(wh: Warehouse, labels: DataFrame) -> DataFrame:
    """Picks carrying the listed unit labels, numbering repeats of each label."""
    picks = wh.pick.join(_keys(labels, "ilpn"), "ilpn", "left_semi")
    return sequence_labels(_with_order(wh, picks), ("ilpn",)).select(*PICK_COLUMNS)


def picks_by_order(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """All unit picks of the listed orders, label sequence numbers, carrier and a quoted key; by label desc."""
    picks = wh.pick.join(_keys(orders, "order_number"), "order_number", "left_semi")
    return (
        sequence_labels(_with_order(wh, picks), ("order_number", "ilpn"))
        .withColumn("quoted_key", quoted_key("ilpn"))
        .orderBy(F.col("ilpn").desc_nulls_last(), "pick_id")
        .select(*PICK_COLUMNS, "carrier_code", "quoted_key")
    )


def duplicate_labels(wh: Warehouse, prefix: str = "IL0000000") -> DataFrame:
    """Picks whose label starts with ``prefix``, numbered within each label; above 1 is a reused label."""
    picks = wh.pick.filter(F.col("ilpn").startswith(prefix.upper().rstrip()))
    return sequence_labels(picks, ("ilpn",)).select(
        "order_number", "pick_id", "status", "item_number", "ilpn", "duplicates", "container_id"
    )


def event_time_text(c: str = "event_ts"):
    """A time as ``Mon dd yyyy hh:miAM`` with the day and hour padded by a space, as the conveyor log prints it."""
    ts = F.col(c)
    return F.format_string(
        "%s %2d %s %2d:%s%s",
        F.date_format(ts, "MMM"), F.dayofmonth(ts), F.date_format(ts, "yyyy"),
        F.date_format(ts, "h").cast("int"), F.date_format(ts, "mm"), F.date_format(ts, "a"),
    )


def latest_pick_events(events: DataFrame) -> DataFrame:
    """Carton-pick and repick events, one row per (order, type, item, label) with their latest time."""
    return (
        events.filter(F.col("event_type").isin("CARTONPICK", "REPICK"))
        .groupBy("order_number", "event_type", "item_number", "label")
        .agg(F.max(event_time_text()).alias("event_time_text"), F.max("event_ts").alias("last_event_ts"))
    )


def _pick_event_rows(wh: Warehouse, orders: DataFrame) -> DataFrame:
    keys = _keys(orders, "order_number")
    picks = wh.pick.join(keys, "order_number", "left_semi")
    events = latest_pick_events(wh.pick_event.join(keys, "order_number", "left_semi"))
    return picks.join(events, ["order_number", "item_number"], "inner").select(
        "order_number", "pick_id", "status", "item_number", "ilpn", "event_type", "event_time_text",
        "last_event_ts", F.col("label").alias("event_label"), "container_id",
    )


def pick_events(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Unit picks of the listed orders beside the conveyor's last carton-pick and repick events of the item.

    Picks and events meet on order and item, many to many, after the events are
    reduced per (order, type, item, label).
    """
    return _pick_event_rows(wh, orders).drop("container_id")


def unlabelled_picks(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Picks of the listed orders with no unit label although the conveyor saw the item picked."""
    rows = _pick_event_rows(wh, orders).filter(F.col("ilpn").isNull())
    return rows.withColumn("quoted_key", quoted_key("ilpn")).select(
        "order_number", "pick_id", "status", "item_number", "ilpn", "event_type", "event_time_text",
        "last_event_ts", "event_label", "quoted_key", "container_id",
    )


def items_left_out(wh: Warehouse, labels: DataFrame) -> DataFrame:
    """For stray unit labels: the order, item, ship-to address and every packer who packed on that order."""
    picks = wh.pick.join(_keys(labels, "ilpn"), "ilpn", "left_semi").select("order_number", "item_number")
    packers = wh.tran.filter(F.col("tran_type") == "317").select("order_number", "employee_id").distinct()
    items = wh.item.select("item_number", "description")
    orders = wh.order.select(
        "order_number", "ship_to_name", "ship_to_addr1", "ship_to_addr2", "ship_to_city", "ship_to_state",
        "ship_to_zip", "ship_to_country_code", "carrier",
    )
    return (
        picks.join(items, "item_number", "inner")
        .join(packers, "order_number", "inner")
        .join(orders, "order_number", "left")
        .select("order_number", "item_number", "description", "employee_id", "ship_to_name", "ship_to_addr1",
                "ship_to_addr2", "ship_to_city", "ship_to_state", "ship_to_zip", "ship_to_country_code", "carrier")
        .distinct()
    )


def order_profile(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """The listed orders with ship-to address, service level, picks and labels, and import carrier."""
    listed = wh.order.join(_keys(orders, "order_number"), "order_number", "left_semi")
    picks = wh.pick.select("order_number", "item_number", "ilpn")
    imports = wh.imports.select("order_number", "pre_paid", F.col("carrier_code").alias("import_carrier_code"))
    cc, paid = F.col("import_carrier_code"), F.col("pre_paid")
    payment = F.when(paid == "Y", " Paid").when(paid == "N", " Unpaid")
    carrier_type = (
        F.when(cc == "INS", F.concat(F.lit("Economy"), payment))
        .when(cc == "INE", F.concat(F.lit("Priority"), payment))
        .when(cc == "2DAY", "FDE2")
        .when(cc == "1DAY", "FDE1/P")
        .when(cc == "STND", "DHLOLB or DHLDOM")
    )
    return (
        listed.join(picks, "order_number", "left")
        .join(imports, "order_number", "left")
        .select(
            carrier_type.alias("carrier_type"), F.col("carrier_code").alias("order_carrier_code"), "order_number",
            "order_date", "ship_to_name", "ship_to_addr1", "ship_to_addr2", "ship_to_city", "ship_to_state",
            "ship_to_zip", "ship_to_country_code", "ship_to_country_name", "ship_to_phone", "status", "order_type",
            "customer_name", "item_number", "ilpn", "pre_paid", "import_carrier_code",
        )
    )


def order_tote_groups(wh: Warehouse) -> DataFrame:
    """Orders entangled through a shared tote or unit label, grouped transitively.

    ``group_id`` is the smallest order number of the group and ``group_size``
    its number of orders; an order sharing nothing forms a group of one.
    """
    from palletry.operators.graph import connected_components

    picks = wh.pick.filter(F.col("container_id").isNotNull() | F.col("ilpn").isNotNull())
    edges = picks.select(
        F.col("order_number").alias("node"),
        F.explode(F.array_compact(F.array(
            F.concat(F.lit("T:"), F.col("container_id")), F.concat(F.lit("L:"), F.col("ilpn"))
        ))).alias("key"),
    )
    groups = connected_components(edges)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("order_number"), F.col("component").alias("group_id"), "group_size"
    )
