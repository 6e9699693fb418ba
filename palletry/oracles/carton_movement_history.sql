m AS (SELECT DISTINCT ON (tran_log_id) * FROM t WHERE hu_id IS NOT NULL AND location_id_2 IS NOT NULL
   AND tran_type IN ('201','202','614','800'))
SELECT hu_id, CAST(row_number() OVER w AS INTEGER) step, tran_log_id, tran_type, scan_ts scan_time, location_id from_location,
  location_id_2 to_location, employee_id, epoch_us(lead(scan_ts) OVER w - scan_ts) / 60000000.0 dwell_minutes
FROM m WINDOW w AS (PARTITION BY hu_id ORDER BY scan_ts, tran_log_id)
