WITH
o AS (SELECT upper(rtrim(order_number)) order_number, upper(trim(wh_id)) wh_id, order_date, latest_ship_date, priority,
        upper(trim(status)) status, upper(trim(order_type)) order_type, upper(trim(wcs_status)) wcs_status,
        upper(trim(carrier_code)) carrier_code, carrier, ship_to_name FROM wh_order),
l AS (SELECT upper(rtrim(order_number)) order_number, upper(trim(wh_id)) wh_id, line_number,
        upper(rtrim(item_number)) item_number, qty, cancel_qty, bo_qty FROM wh_order_line),
p AS (SELECT pick_id, upper(rtrim(order_number)) order_number, line_number, upper(rtrim(item_number)) item_number,
        upper(trim(status)) status, planned_quantity, picked_quantity, packed_quantity, upper(rtrim(ilpn)) ilpn,
        upper(rtrim(container_id)) container_id FROM wh_pick),
s AS (SELECT DISTINCT upper(rtrim(item_number)) item_number, upper(rtrim(location_id)) location_id,
        upper(rtrim(hu_id)) hu_id, actual_qty, upper(trim(status)) status, type FROM wh_stock),
i AS (SELECT item_master_id, upper(rtrim(item_number)) item_number, description, style, color, size, variant_id FROM wh_item),
im AS (SELECT upper(rtrim(order_number)) order_number, order_date, upper(trim(order_type)) order_type,
        upper(trim(carrier_code)) carrier_code, upper(trim(import_status)) import_status, inserted_at FROM wh_import),
e AS (SELECT upper(rtrim(id)) id, name FROM wh_employee),
t AS (SELECT tran_log_id, trim(tran_type) tran_type, end_tran_date, end_tran_time,
        CAST(end_tran_date AS DATE) + (end_tran_time - CAST(CAST(end_tran_time AS DATE) AS TIMESTAMP)) scan_ts,
        upper(rtrim(employee_id)) employee_id, upper(rtrim(employee_id_2)) employee_id_2, rtrim(location_id) location_id,
        rtrim(location_id_2) location_id_2, upper(rtrim(hu_id)) hu_id, upper(rtrim(order_number)) order_number,
        line_number, tran_qty, upper(rtrim(item_number)) item_number FROM wh_tran),
wv AS (SELECT upper(rtrim(order_number)) order_number, wave_id, created_at, first_pick_at FROM wh_wave_order),
il AS (SELECT DISTINCT upper(rtrim(order_number)) order_number, upper(rtrim(item_number)) item_number, qty, inserted_at
        FROM wh_import_line),
mt AS (SELECT upper(rtrim(order_number)) order_number, matched_date FROM wh_match),
hu AS (SELECT upper(rtrim(hu_id)) hu_id, upper(rtrim(control_number)) order_number FROM wh_handling_unit),
lg AS (SELECT DISTINCT upper(rtrim(order_number)) order_number, logged_at, upper(trim(error_text)) error_text FROM wh_label_log),
sp AS (SELECT upper(rtrim(order_number)) order_number, upper(rtrim(item_number)) item_number, event_ts, label
        FROM (SELECT DISTINCT * FROM wh_pick_event) WHERE upper(trim(event_type)) = 'SHORTPICK')
