scan AS (SELECT DISTINCT tran_log_id, tran_type, item_number, scan_ts, tran_qty FROM t
   WHERE tran_type IN ('610', '317', '201', '202', '101', '700') AND item_number IS NOT NULL),
part AS (
  SELECT item_number, CAST(order_date AS DATE) activity_date, 'ordered' kind, coalesce(qty, 0) qty, order_number FROM l JOIN o USING (order_number)
  UNION ALL SELECT item_number, CAST(scan_ts AS DATE), tran_type, coalesce(tran_qty, 0), NULL FROM scan
  UNION ALL SELECT item_number, CAST(event_ts AS DATE), 'short', 0, NULL FROM sp)
SELECT item_number, activity_date, coalesce(sum(qty) FILTER (WHERE kind = 'ordered'), 0.0) ordered_units, count(DISTINCT order_number) orders,
  coalesce(sum(qty) FILTER (WHERE kind = '610'), 0.0) matched_units, coalesce(sum(qty) FILTER (WHERE kind = '317'), 0.0) packed_units,
  coalesce(sum(qty) FILTER (WHERE kind = '201'), 0.0) pulled_units, coalesce(sum(qty) FILTER (WHERE kind = '202'), 0.0) dropped_units,
  coalesce(sum(qty) FILTER (WHERE kind = '101'), 0.0) received_units, coalesce(sum(qty) FILTER (WHERE kind = '700'), 0.0) adjusted_units,
  count(*) FILTER (WHERE kind = 'short') short_picks
FROM part GROUP BY 1, 2
