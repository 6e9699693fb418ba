"""Declared schemas of the warehouse tables.

Every table is read with an explicit schema so that a change in the extract
fails loudly at the scan instead of silently changing a report.  Timestamps in
the extracts are local wall-clock values without a zone, so they are read as
``timestamp_ntz``: no session time zone ever shifts them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL: dict[str, str] = {
    "wh_order": (
        "order_number string, wh_id string, order_date timestamp_ntz, latest_ship_date timestamp_ntz, "
        "priority int, status string, order_type string, wcs_status string, carrier_code string, "
        "carrier string, customer_name string, ship_to_name string, ship_to_addr1 string, "
        "ship_to_addr2 string, ship_to_city string, ship_to_state string, ship_to_zip string, "
        "ship_to_country_code string, ship_to_country_name string, ship_to_phone string"
    ),
    "wh_order_line": (
        "order_number string, wh_id string, line_number int, item_number string, qty double, "
        "cancel_qty double, bo_qty double"
    ),
    "wh_pick": (
        "pick_id bigint, order_number string, line_number int, item_number string, status string, "
        "planned_quantity double, picked_quantity double, packed_quantity double, ilpn string, "
        "container_id string"
    ),
    "wh_item": (
        "item_master_id bigint, item_number string, alt_item_number string, description string, "
        "style string, color string, size string, variant_id bigint"
    ),
    "wh_stock": "item_number string, location_id string, hu_id string, actual_qty double, status string, type bigint",
    "wh_location": "location_id string, type string",
    "wh_employee": "id string, name string",
    "wh_tran": (
        "tran_log_id bigint, tran_type string, description string, end_tran_date timestamp_ntz, "
        "end_tran_time timestamp_ntz, employee_id string, employee_id_2 string, location_id string, "
        "location_id_2 string, hu_id string, hu_id_2 string, item_number string, order_number string, "
        "line_number int, tran_qty double, generic_attribute_2 string"
    ),
    "wh_import": (
        "order_number string, order_date timestamp_ntz, order_type string, carrier_code string, "
        "pre_paid string, import_status string, inserted_at timestamp_ntz"
    ),
    "wh_handling_unit": (
        "hu_id string, control_number string, location_id string, packed_on timestamp_ntz, load_id string"
    ),
    "wh_shipment": (
        "order_number string, hu_id string, tracking_number string, label_status string, suid string, puid string"
    ),
    "wh_pick_event": (
        "order_number string, event_type string, item_number string, event_ts timestamp_ntz, label string"
    ),
    "wh_import_line": "order_number string, item_number string, qty double, inserted_at timestamp_ntz",
    "wh_match": "order_number string, matched_date timestamp_ntz, location_id string",
    "wh_label_log": "order_number string, logged_at timestamp_ntz, error_text string",
    "wh_wave_order": "order_number string, wave_id bigint, created_at timestamp_ntz, first_pick_at timestamp_ntz",
}

TABLES: tuple[str, ...] = tuple(TABLE_DDL)


def schema_of(table: str) -> StructType:
    """The declared ``StructType`` of one warehouse table."""
    return StructType.fromDDL(TABLE_DDL[table])
