"""Runnable jobs: each takes a Spark session and the folder holding the warehouse tables.

A job loads the tables (lazily, with declared schemas) and runs one report with
the parameters of a daily run.  ``RunDefaults`` holds those parameters; a
scheduler passes its own ``as_of`` and date windows instead.  Reports that take
key lists (items, cartons, orders, labels, merchant requests) are called
directly from ``palletry.plans`` with the caller's list as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from palletry.plans import (
    exceptions, floor, forecasts, fulfilment, history, inventory, learned, orders, picking, replenishment, waves,
)
from palletry.session import job_folder
from palletry.sources.tables import load_warehouse


@dataclass(frozen=True)
class RunDefaults:
    """Parameters of a daily run: the instant of the run and the date windows it looks at."""

    as_of: dt.datetime = dt.datetime(2026, 11, 30, 22, 0, 0)
    order_range: tuple[dt.date, dt.date] = (dt.date(2026, 11, 28), dt.date(2026, 11, 30))
    released_range: tuple[dt.date, dt.date] = (dt.date(2026, 11, 20), dt.date(2026, 11, 27))
    sla: dt.datetime = dt.datetime(2026, 12, 1, 16, 0, 0)
    order_date: dt.date = dt.date(2026, 11, 29)
    after_date: dt.date = dt.date(2026, 11, 15)
    date_range: tuple[dt.date, dt.date] = (dt.date(2026, 11, 28), dt.date(2026, 11, 30))
    first_hour: dt.datetime = dt.datetime(2026, 10, 1)
    backtest_range: tuple[dt.date, dt.date] = (dt.date(2026, 10, 29), dt.date(2026, 11, 23))


RUN = RunDefaults()


def replen_by_order_date(spark: SparkSession, tables: str) -> DataFrame:
    """Write the daily pull list into its dated table, as the partition of the run's day, and return that day."""
    pulls = replenishment.replen_by_order_date(load_warehouse(spark, tables), RUN.order_range, RUN.released_range)
    return replenishment.write_pull_list(pulls, RUN.as_of.date(), job_folder(spark, "pull_list", tables))


def replen_by_sla(spark: SparkSession, tables: str) -> DataFrame:
    return replenishment.replen_by_sla(load_warehouse(spark, tables), RUN.sla, RUN.released_range)


def replen_expedited(spark: SparkSession, tables: str) -> DataFrame:
    return replenishment.replen_expedited(load_warehouse(spark, tables), RUN.as_of)


def replen_days_of_supply(spark: SparkSession, tables: str) -> DataFrame:
    return replenishment.replen_days_of_supply(load_warehouse(spark, tables), RUN.as_of)


def replen_wave_release(spark: SparkSession, tables: str) -> DataFrame:
    return waves.replen_wave_release(load_warehouse(spark, tables), RUN.as_of)


def forecast_backtest(spark: SparkSession, tables: str) -> DataFrame:
    return forecasts.forecast_backtest(load_warehouse(spark, tables), *RUN.backtest_range)


def order_fill_outlook(spark: SparkSession, tables: str) -> DataFrame:
    return fulfilment.order_fill_outlook(load_warehouse(spark, tables))


def unit_flow_audit(spark: SparkSession, tables: str) -> DataFrame:
    return fulfilment.unit_flow_audit(load_warehouse(spark, tables))


def on_time_shipping(spark: SparkSession, tables: str) -> DataFrame:
    return fulfilment.on_time_shipping(load_warehouse(spark, tables), RUN.as_of)


def extract_integrity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Write the rows that fail a check to quarantine and return the counts of all checks."""
    wh = load_warehouse(spark, tables)
    exceptions.write_integrity_quarantine(wh, job_folder(spark, "extract_quarantine", tables))
    return exceptions.extract_integrity_audit(wh)


def label_error_impact(spark: SparkSession, tables: str) -> DataFrame:
    return exceptions.label_error_impact(load_warehouse(spark, tables))


def short_pick_causes(spark: SparkSession, tables: str) -> DataFrame:
    return exceptions.short_pick_causes(load_warehouse(spark, tables))


def order_event_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write the order history, partitioned by event day, and return it."""
    return history.write_order_event_history(load_warehouse(spark, tables), job_folder(spark, "order_history", tables))


def item_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Write the item-by-day table, replacing the days it has rows for, and return it."""
    return history.write_item_daily_activity(load_warehouse(spark, tables), job_folder(spark, "item_activity", tables))


def work_in_progress_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    return history.work_in_progress_by_hour(load_warehouse(spark, tables), RUN.first_hour, RUN.as_of)


def empty_pick_face(spark: SparkSession, tables: str) -> DataFrame:
    return replenishment.empty_pick_face(load_warehouse(spark, tables))


def supply_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return replenishment.supply_coverage(load_warehouse(spark, tables), RUN.as_of)


def item_supply_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return replenishment.item_supply_forecast(load_warehouse(spark, tables), RUN.as_of)


def stock_position_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Write the run day's stock position into the snapshot table (that day's partition only) and return it."""
    return replenishment.write_stock_position_snapshot(
        load_warehouse(spark, tables), RUN.as_of.date(), job_folder(spark, "stock_position", tables)
    )


def pick_face_allocation(spark: SparkSession, tables: str) -> DataFrame:
    return inventory.pick_face_allocation(load_warehouse(spark, tables))


def potential_shorts(spark: SparkSession, tables: str) -> DataFrame:
    return inventory.potential_shorts(load_warehouse(spark, tables), RUN.date_range)


def shorts_validation_lines(spark: SparkSession, tables: str) -> DataFrame:
    return inventory.shorts_validation_lines(load_warehouse(spark, tables), RUN.as_of.date())


def shorts_validation_stock(spark: SparkSession, tables: str) -> DataFrame:
    return inventory.shorts_validation_stock(load_warehouse(spark, tables), RUN.date_range, RUN.as_of)


def expedited_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    return orders.expedited_status_counts(load_warehouse(spark, tables), RUN.as_of)


def expedited_open_orders(spark: SparkSession, tables: str) -> DataFrame:
    return orders.expedited_open_orders(load_warehouse(spark, tables), RUN.as_of)


def expedited_end_of_day(spark: SparkSession, tables: str) -> DataFrame:
    return orders.expedited_end_of_day(load_warehouse(spark, tables), RUN.as_of)


def expedited_ship_validation(spark: SparkSession, tables: str) -> DataFrame:
    return orders.expedited_ship_validation(load_warehouse(spark, tables), RUN.as_of)


def sla_queue(spark: SparkSession, tables: str) -> DataFrame:
    return orders.sla_queue(load_warehouse(spark, tables), limit=None)


def carton_scan_trail(spark: SparkSession, tables: str) -> DataFrame:
    return floor.carton_scan_trail(load_warehouse(spark, tables))


def sla_breach_watch(spark: SparkSession, tables: str) -> DataFrame:
    return orders.sla_breach_watch(load_warehouse(spark, tables), RUN.as_of)


def backlog_by_service(spark: SparkSession, tables: str) -> DataFrame:
    return orders.backlog_by_service(load_warehouse(spark, tables))


def backlog_service_pivot(spark: SparkSession, tables: str) -> DataFrame:
    return orders.backlog_service_pivot(load_warehouse(spark, tables))


def backlog_daily(spark: SparkSession, tables: str) -> DataFrame:
    return orders.backlog_daily(load_warehouse(spark, tables), RUN.as_of)


def backlog_total(spark: SparkSession, tables: str) -> DataFrame:
    return orders.backlog_total(load_warehouse(spark, tables))


def open_lines_by_status(spark: SparkSession, tables: str) -> DataFrame:
    return orders.open_lines_by_status(load_warehouse(spark, tables))


def open_lines_total(spark: SparkSession, tables: str) -> DataFrame:
    return orders.open_lines_total(load_warehouse(spark, tables))


def orphan_imports(spark: SparkSession, tables: str) -> DataFrame:
    return orders.orphan_imports(load_warehouse(spark, tables), RUN.as_of)


def backlog_by_date_status(spark: SparkSession, tables: str) -> DataFrame:
    return orders.backlog_by_date_status(load_warehouse(spark, tables))


def day_status_summary(spark: SparkSession, tables: str) -> DataFrame:
    return orders.day_status_summary(load_warehouse(spark, tables), RUN.order_date)


def day_order_detail(spark: SparkSession, tables: str) -> DataFrame:
    return orders.day_order_detail(load_warehouse(spark, tables), RUN.order_date)


def order_number_range(spark: SparkSession, tables: str) -> DataFrame:
    return orders.order_number_range(load_warehouse(spark, tables), RUN.order_date)


def wrong_order_type(spark: SparkSession, tables: str) -> DataFrame:
    return orders.wrong_order_type(load_warehouse(spark, tables))


def retail_progress(spark: SparkSession, tables: str) -> DataFrame:
    return orders.retail_progress(load_warehouse(spark, tables))


def retail_summary(spark: SparkSession, tables: str) -> DataFrame:
    return orders.retail_summary(load_warehouse(spark, tables))


def imports_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    return orders.imports_by_hour(load_warehouse(spark, tables), RUN.as_of)


def import_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Write the daily import reconciliation and the quarantined import rows; returns the reconciliation."""
    return orders.write_import_reconciliation(
        load_warehouse(spark, tables), job_folder(spark, "import_reconciliation", tables)
    )


def manual_pick_by_date(spark: SparkSession, tables: str) -> DataFrame:
    return picking.manual_pick_by_date(load_warehouse(spark, tables), RUN.order_date)


def consolidation_status(spark: SparkSession, tables: str) -> DataFrame:
    return picking.consolidation_status(load_warehouse(spark, tables))


def consolidation_scanned(spark: SparkSession, tables: str) -> DataFrame:
    return picking.consolidation_scanned(load_warehouse(spark, tables), RUN.after_date)


def duplicate_labels(spark: SparkSession, tables: str) -> DataFrame:
    return picking.duplicate_labels(load_warehouse(spark, tables))


def order_tote_groups(spark: SparkSession, tables: str) -> DataFrame:
    return picking.order_tote_groups(load_warehouse(spark, tables))


def night_shift_packing(spark: SparkSession, tables: str) -> DataFrame:
    return floor.night_shift_packing(load_warehouse(spark, tables), RUN.as_of)


def packing_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    return floor.packing_by_hour(load_warehouse(spark, tables), RUN.date_range)


def employee_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    return floor.employee_daily_activity(load_warehouse(spark, tables))


def order_cycle_times(spark: SparkSession, tables: str) -> DataFrame:
    return floor.order_cycle_times(load_warehouse(spark, tables))


def hourly_floor_throughput(spark: SparkSession, tables: str) -> DataFrame:
    return floor.hourly_floor_throughput(load_warehouse(spark, tables))


def carton_location_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    return floor.carton_location_mismatch(load_warehouse(spark, tables))


def carton_movement_history(spark: SparkSession, tables: str) -> DataFrame:
    return floor.carton_movement_history(load_warehouse(spark, tables))


def approx_orders_packed_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    return floor.approx_orders_packed_by_hour(load_warehouse(spark, tables))


def approx_pick_to_pack_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return floor.approx_pick_to_pack_quantiles(load_warehouse(spark, tables))


def heavy_hitter_items(spark: SparkSession, tables: str) -> DataFrame:
    return floor.heavy_hitter_items(load_warehouse(spark, tables))


def learned_item_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return learned.learned_item_demand_forecast(load_warehouse(spark, tables), RUN.as_of)


def learned_late_shipment_risk(spark: SparkSession, tables: str) -> DataFrame:
    return learned.learned_late_shipment_risk(load_warehouse(spark, tables), RUN.as_of)


def learned_scan_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    return learned.learned_scan_anomalies(load_warehouse(spark, tables))


def learned_slotting_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return learned.learned_slotting_clusters(load_warehouse(spark, tables))
