WITH event AS (
  SELECT order_number, 'wh_order' source, 'ORDERED' event, order_date event_at, NULL detail FROM (SELECT DISTINCT * FROM wh_order)
  UNION ALL SELECT order_number, 'wh_import', 'IMPORTED', inserted_at, import_status FROM (SELECT DISTINCT * FROM wh_import)
  UNION ALL SELECT order_number, 'wh_wave_order', 'WAVED', created_at, CAST(wave_id AS VARCHAR) FROM (SELECT DISTINCT * FROM wh_wave_order)
  UNION ALL SELECT order_number, 'wh_label_log', 'LABEL', logged_at, error_text FROM (SELECT DISTINCT * FROM wh_label_log)
  UNION ALL SELECT order_number, 'wh_pick_event', upper(trim(event_type)), event_ts, item_number FROM (SELECT DISTINCT * FROM wh_pick_event)
  UNION ALL SELECT order_number, 'wh_match', 'MATCHED', matched_date, location_id FROM (SELECT DISTINCT * FROM wh_match)
  UNION ALL SELECT order_number, 'wh_tran', upper(trim(tran_type)),
    CAST(end_tran_date AS DATE) + (end_tran_time - CAST(CAST(end_tran_time AS DATE) AS TIMESTAMP)), location_id
    FROM (SELECT DISTINCT * FROM wh_tran)),
named AS (SELECT upper(rtrim(order_number)) order_number, source, event, event_at, detail FROM event
  WHERE order_number IS NOT NULL AND event_at IS NOT NULL)
SELECT order_number, CAST(row_number() OVER w AS INTEGER) step, event_at, CAST(event_at AS DATE) event_day, source, event, detail,
  epoch_us(event_at - lag(event_at) OVER w) / 60000000.0 minutes_since_previous
FROM named WINDOW w AS (PARTITION BY order_number ORDER BY event_at, source, event, detail NULLS FIRST)
