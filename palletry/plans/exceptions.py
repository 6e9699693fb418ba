"""Exceptions to chase: extract rows without a partner, label errors that block orders, causes of short picks."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletry.functions import rules
from palletry.functions.codes import code, key
from palletry.functions.time import minutes_between, scan_time
from palletry.operators.allocation import next_values, ordered_running
from palletry.sources.tables import Warehouse

# ---------------------------------------------------------------- extracts against each other


@dataclass(frozen=True)
class PartnerCheck:
    """Rows of ``rows`` whose ``columns`` are all known must find equal values in ``partner_columns`` of ``partners``."""

    name: str
    rows: DataFrame
    columns: tuple[str, ...]
    partners: DataFrame
    partner_columns: tuple[str, ...]

    def checked(self) -> DataFrame:
        return self.rows.dropna(subset=list(self.columns))

    def known(self) -> DataFrame:
        """The distinct partner values, under the names of the checked columns."""
        return self.partners.select(*[F.col(p).alias(c) for p, c in zip(self.partner_columns, self.columns)]).distinct()

    def counts(self) -> DataFrame:
        """One row; rows are counted per value first, so a frequent value is joined once."""
        values = self.checked().groupBy(*self.columns).agg(F.count(F.lit(1)).alias("n"))
        alone = F.col("_known").isNull()
        return values.join(self.known().withColumn("_known", F.lit(True)), list(self.columns), "left").agg(
            F.lit(self.name).alias("check_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows_checked"),
            F.coalesce(F.sum(F.when(alone, F.col("n"))), F.lit(0)).alias("failed_rows"),
            F.count_if(alone).alias("failed_keys"),
        )

    def failures(self) -> DataFrame:
        return self.checked().join(self.known(), list(self.columns), "left_anti").select(*self.rows.columns)


def partner_checks(wh: Warehouse) -> list[PartnerCheck]:
    """What the night's extracts must agree on before any report runs."""
    order, line = ("order_number",), ("order_number", "line_number", "item_number")
    committed = wh.stock_rows.filter(F.col("type") > 0)
    people = wh.tran.filter(F.col("employee_id") != "WCS")
    return [
        PartnerCheck("LINE_ORDER", wh.order_line, order, wh.order, order),
        PartnerCheck("PICK_LINE", wh.pick, line, wh.order_line, line),
        PartnerCheck("EVENT_PICK", wh.pick_event, ("order_number", "item_number"), wh.pick, ("order_number", "item_number")),
        PartnerCheck("STOCK_ITEM", wh.stock_rows, ("item_number",), wh.item, ("item_number",)),
        PartnerCheck("STOCK_LOCATION", wh.stock_rows, ("location_id",), wh.location, ("location_id",)),
        PartnerCheck("STOCK_PICK", committed, ("type",), wh.pick, ("pick_id",)),
        PartnerCheck("SCAN_ORDER", wh.tran, order, wh.order, order),
        PartnerCheck("SCAN_EMPLOYEE", people, ("employee_id",), wh.employee, ("id",)),
        PartnerCheck("IMPORT_ORDER", wh.imports, order, wh.order, order),
        PartnerCheck("PARCEL_ORDER", wh.handling_unit, ("control_number",), wh.order, order),
        PartnerCheck("LABEL_PARCEL", wh.shipment, ("order_number", "hu_id"), wh.handling_unit, ("control_number", "hu_id")),
    ]


def extract_integrity_audit(wh: Warehouse) -> DataFrame:
    """Per check, the rows looked at and those whose partner is missing in another extract."""
    return reduce(DataFrame.unionByName, [check.counts() for check in partner_checks(wh)])


def write_integrity_quarantine(wh: Warehouse, path: str) -> None:
    """Write every check's failing rows, with all their columns, to ``<path>/check_name=<check>``."""
    for check in partner_checks(wh):
        check.failures().write.mode("overwrite").parquet(os.path.join(path, f"check_name={check.name}"))


# ---------------------------------------------------------------- labels


def label_error_impact(wh: Warehouse) -> DataFrame:
    """Per label or rating error: the orders it hit, how long until a label succeeded, and what it still blocks.

    An order is solved when a label succeeded at or after its last such error, closed when it needs no label any
    more, and blocked otherwise, also if the order table does not know it.  Repeated log rows change nothing.
    """
    error, at = F.col("error_text"), F.col("logged_at")
    from_here = Window.partitionBy("order_number").orderBy("logged_at").rangeBetween(
        Window.currentRow, Window.unboundedFollowing)
    log = wh.label_log.withColumn("solved_at", F.min(F.when(error.isNull(), at)).over(from_here))
    hit = log.filter(error.isNotNull()).groupBy(code("error_text").alias("error_text"), "order_number").agg(
        F.min("logged_at").alias("first_at"), F.max_by("solved_at", "logged_at").alias("solved_at"))
    outcome = F.when(F.col("solved_at").isNotNull(), "solved").when(F.col("status").isin(*rules.CLOSED), "closed").otherwise("blocked")
    blocked = F.col("outcome") == "blocked"
    return (
        hit.join(wh.order.select("order_number", "status"), "order_number", "left")
        .withColumn("outcome", outcome)
        .groupBy("error_text")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            *[F.count_if(F.col("outcome") == o).alias(o) for o in ("solved", "closed", "blocked")],
            F.avg(minutes_between("first_at", "solved_at")).alias("minutes_to_success"),
            F.min(F.when(blocked, F.col("first_at"))).alias("oldest_blocked_at"),
        )
    )


# ---------------------------------------------------------------- short picks


def carton_trips(wh: Warehouse) -> DataFrame:
    """When cartons left bulk (``pulled_at``) and reached a pick face (``arrived_at``, null if never), per item.

    A carton pulled again before it arrives is on one trip.
    """
    log = wh.tran.filter(F.col("tran_type").isin("201", "202", "614", "800") & F.col("hu_id").isNotNull())
    pulled = F.col("tran_type") == "201"
    scans = log.select("hu_id", "item_number", pulled.alias("pulled"), scan_time().alias("at"),
                       rules.is_pick_face(F.upper("location_id_2")).alias("at_face"))
    from_here = Window.partitionBy("hu_id").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    arrival = F.min(F.when(~F.col("pulled") & F.col("at_face"), F.col("at"))).over(from_here)
    return (
        scans.withColumn("arrived_at", arrival)
        .filter(F.col("pulled") & F.col("item_number").isNotNull())
        .groupBy("item_number", "hu_id", "arrived_at")
        .agg(F.min("at").alias("pulled_at"), F.max("at").alias("last_pulled_at"))
    )


def short_picks(wh: Warehouse) -> DataFrame:
    """The conveyor's short picks, exact copies counted once; labels stay as stored."""
    events = wh.raw["wh_pick_event"].filter(code("event_type") == "SHORTPICK").distinct()
    return events.withColumns({c: key(c) for c in ("order_number", "item_number")})


def short_pick_causes(wh: Warehouse) -> DataFrame:
    """For every short pick, whether a carton of the item was on its way, was pulled only later, or never.

    Cartons leaving and arriving and the short picks are put on one time line per item: the cartons on their way
    are a running sum, the next arrival the nearest one ahead.  The line is worked on hour by hour, so that the
    promotional item is spread over many tasks.
    """
    trips = carton_trips(wh)
    none = F.lit(None)

    def part(df: DataFrame, at: str, turn: int, moving: float, **values) -> DataFrame:
        columns = {"order_number": none.cast("string"), "label": none.cast("string"), "arrival": none.cast("timestamp_ntz"),
                   "pull": none.cast("timestamp_ntz"), **values}
        return df.filter(F.col(at).isNotNull()).select(
            "item_number", F.col(at).alias("at"), F.lit(turn).alias("turn"), F.lit(moving).alias("moving"),
            *[c.alias(n) for n, c in columns.items()])

    shorts = short_picks(wh)
    # At one instant cartons move before picks fall short.
    line = (
        part(trips, "pulled_at", 0, 1.0)
        .unionByName(part(trips, "last_pulled_at", 0, 0.0, pull=F.col("last_pulled_at")))
        .unionByName(part(trips, "arrived_at", 0, -1.0, arrival=F.col("arrived_at")))
        .unionByName(part(shorts, "event_ts", 1, 0.0, order_number=F.col("order_number"), label=F.col("label")))
    )
    hour, order = F.date_trunc("hour", "at"), [F.col("at"), F.col("turn")]
    ahead = next_values(line, ["item_number"], hour, order, {"arrival": "next_arrival_at", "pull": "next_pull_at"})
    counted = ordered_running(ahead, ["item_number"], hour, order, value="moving", total_col="on_way")
    on_way = F.col("cartons_on_way") > 0
    return (
        counted.filter(F.col("turn") == 1)
        .withColumn("cartons_on_way", F.col("on_way").cast("bigint"))
        .select(
            "order_number", "item_number", "label", F.col("at").alias("event_ts"), "cartons_on_way", "next_arrival_at",
            minutes_between("at", "next_arrival_at").alias("wait_minutes"),
            F.when(on_way, "ON THE WAY").when(F.col("next_pull_at").isNotNull(), "PULLED LATER").otherwise("NOT PULLED").alias("cause"),
        )
    )
