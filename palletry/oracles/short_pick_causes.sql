pull AS (SELECT DISTINCT item_number, hu_id, scan_ts pulled_at FROM t
   WHERE tran_type = '201' AND hu_id IS NOT NULL AND item_number IS NOT NULL),
face AS (SELECT DISTINCT hu_id, scan_ts FROM t WHERE tran_type IN ('202', '614', '800')
   AND regexp_matches(upper(location_id_2), '^(AA|AB|AC|AD)')),
trip AS (SELECT pull.*, (SELECT min(scan_ts) FROM face WHERE face.hu_id = pull.hu_id AND scan_ts >= pulled_at) arrived_at FROM pull),
judged AS (SELECT order_number, item_number, label, event_ts,
   (SELECT count(DISTINCT hu_id) FROM trip WHERE trip.item_number = sp.item_number AND pulled_at <= event_ts
      AND (arrived_at IS NULL OR arrived_at > event_ts)) cartons_on_way,
   (SELECT min(arrived_at) FROM trip WHERE trip.item_number = sp.item_number AND arrived_at > event_ts) next_arrival_at,
   (SELECT count(*) FROM trip WHERE trip.item_number = sp.item_number AND pulled_at > event_ts) later FROM sp)
SELECT order_number, item_number, label, event_ts, cartons_on_way, next_arrival_at,
  epoch_us(next_arrival_at - event_ts) / 60000000.0 wait_minutes,
  CASE WHEN cartons_on_way > 0 THEN 'ON THE WAY' WHEN later > 0 THEN 'PULLED LATER' ELSE 'NOT PULLED' END cause
FROM judged
