SELECT 'LINE_ORDER' check_name, count(*) rows_checked, count(*) FILTER (WHERE NOT known) failed_rows,
  count(DISTINCT k) FILTER (WHERE NOT known) failed_keys FROM (SELECT k, k IN (SELECT upper(rtrim(order_number)) FROM wh_order WHERE order_number IS NOT NULL) known
  FROM (SELECT upper(rtrim(order_number)) k FROM wh_order_line WHERE order_number IS NOT NULL))
UNION ALL
SELECT 'PICK_LINE' check_name, count(*) rows_checked, count(*) FILTER (WHERE NOT known) failed_rows,
  count(DISTINCT k) FILTER (WHERE NOT known) failed_keys FROM (SELECT k, k IN (SELECT (upper(rtrim(order_number)), line_number, upper(rtrim(item_number))) FROM wh_order_line WHERE order_number IS NOT NULL AND line_number IS NOT NULL AND item_number IS NOT NULL) known
  FROM (SELECT (upper(rtrim(order_number)), line_number, upper(rtrim(item_number))) k FROM wh_pick WHERE order_number IS NOT NULL AND line_number IS NOT NULL AND item_number IS NOT NULL))
UNION ALL
SELECT 'EVENT_PICK' check_name, count(*) rows_checked, count(*) FILTER (WHERE NOT known) failed_rows,
  count(DISTINCT k) FILTER (WHERE NOT known) failed_keys FROM (SELECT k, k IN (SELECT (upper(rtrim(order_number)), upper(rtrim(item_number))) FROM wh_pick WHERE order_number IS NOT NULL AND item_number IS NOT NULL) known
  FROM (SELECT (upper(rtrim(order_number)), upper(rtrim(item_number))) k FROM wh_pick_event WHERE order_number IS NOT NULL AND item_number IS NOT NULL))
UNION ALL
SELECT 'STOCK_ITEM' check_name, count(*) rows_checked, count(*) FILTER (WHERE NOT known) failed_rows,
  count(DISTINCT k) FILTER (WHERE NOT known) failed_keys FROM (SELECT k, k IN (SELECT upper(rtrim(item_number)) FROM wh_item WHERE item_number IS NOT NULL) known
  FROM (SELECT upper(rtrim(item_number)) k FROM wh_stock WHERE item_number IS NOT NULL))
UNION ALL
SELECT 'STOCK_LOCATION' check_name, count(*) rows_checked, count(*) FILTER (WHERE NOT known) failed_rows,
  count(DISTINCT k) FILTER (WHERE NOT known) failed_keys FROM (SELECT k, k IN (SELECT upper(rtrim(location_id)) FROM wh_location WHERE location_id IS NOT NULL) known
  FROM (SELECT upper(rtrim(location_id)) k FROM wh_stock WHERE location_id IS NOT NULL))
UNION ALL
SELECT 'STOCK_PICK' check_name, count(*) rows_checked, count(*) FILTER (WHERE NOT known) failed_rows,
  count(DISTINCT k) FILTER (WHERE NOT known) failed_keys FROM (SELECT k, k IN (SELECT pick_id FROM wh_pick WHERE pick_id IS NOT NULL) known
  FROM (SELECT type k FROM wh_stock WHERE type IS NOT NULL AND type > 0))
UNION ALL
SELECT 'SCAN_ORDER' check_name, count(*) rows_checked, count(*) FILTER (WHERE NOT known) failed_rows,
  count(DISTINCT k) FILTER (WHERE NOT known) failed_keys FROM (SELECT k, k IN (SELECT upper(rtrim(order_number)) FROM wh_order WHERE order_number IS NOT NULL) known
  FROM (SELECT upper(rtrim(order_number)) k FROM wh_tran WHERE order_number IS NOT NULL))
UNION ALL
SELECT 'SCAN_EMPLOYEE' check_name, count(*) rows_checked, count(*) FILTER (WHERE NOT known) failed_rows,
  count(DISTINCT k) FILTER (WHERE NOT known) failed_keys FROM (SELECT k, k IN (SELECT upper(rtrim(id)) FROM wh_employee WHERE id IS NOT NULL) known
  FROM (SELECT upper(rtrim(employee_id)) k FROM wh_tran WHERE employee_id IS NOT NULL AND upper(rtrim(employee_id)) <> 'WCS'))
UNION ALL
SELECT 'IMPORT_ORDER' check_name, count(*) rows_checked, count(*) FILTER (WHERE NOT known) failed_rows,
  count(DISTINCT k) FILTER (WHERE NOT known) failed_keys FROM (SELECT k, k IN (SELECT upper(rtrim(order_number)) FROM wh_order WHERE order_number IS NOT NULL) known
  FROM (SELECT upper(rtrim(order_number)) k FROM wh_import WHERE order_number IS NOT NULL))
UNION ALL
SELECT 'PARCEL_ORDER' check_name, count(*) rows_checked, count(*) FILTER (WHERE NOT known) failed_rows,
  count(DISTINCT k) FILTER (WHERE NOT known) failed_keys FROM (SELECT k, k IN (SELECT upper(rtrim(order_number)) FROM wh_order WHERE order_number IS NOT NULL) known
  FROM (SELECT upper(rtrim(control_number)) k FROM wh_handling_unit WHERE control_number IS NOT NULL))
UNION ALL
SELECT 'LABEL_PARCEL' check_name, count(*) rows_checked, count(*) FILTER (WHERE NOT known) failed_rows,
  count(DISTINCT k) FILTER (WHERE NOT known) failed_keys FROM (SELECT k, k IN (SELECT (upper(rtrim(control_number)), upper(rtrim(hu_id))) FROM wh_handling_unit WHERE control_number IS NOT NULL AND hu_id IS NOT NULL) known
  FROM (SELECT (upper(rtrim(order_number)), upper(rtrim(hu_id))) k FROM wh_shipment WHERE order_number IS NOT NULL AND hu_id IS NOT NULL))
