wave AS (SELECT wave_id, min(first_pick_at) first_pick_at FROM wv WHERE wave_id IS NOT NULL GROUP BY 1
   HAVING min(first_pick_at) > TIMESTAMP '2026-11-30 22:00:00'),
member AS (SELECT wv.order_number, wave.*, latest_ship_date FROM wave JOIN wv USING (wave_id) JOIN o USING (order_number)
   WHERE status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING')),
deadline AS (SELECT wave_id, min(latest_ship_date) ship_deadline FROM member GROUP BY 1),
need AS (SELECT wave_id, first_pick_at, l.item_number,
   sum(CASE WHEN p.pick_id IS NULL THEN coalesce(l.qty, 0) ELSE 1 END - coalesce(p.picked_quantity, 0)) wave_need
   FROM member JOIN l USING (order_number) LEFT JOIN p ON p.order_number = l.order_number
     AND p.line_number = l.line_number AND p.item_number = l.item_number GROUP BY ALL HAVING wave_need > 0),
total AS (SELECT *, sum(wave_need) OVER (PARTITION BY item_number ORDER BY first_pick_at, wave_id) total_need FROM need),
pos AS (SELECT item_number,
   coalesce(sum(actual_qty) FILTER (WHERE status = 'A' AND regexp_matches(location_id, '^(AA|AB|AC|AD)')), 0.0) pm_qty,
   coalesce(sum(actual_qty) FILTER (WHERE regexp_matches(location_id,
     '^(CP|OS|RCV|RESTOCKER|CART|SFS|REC|TRANS|INV|RIM|[1-9])')), 0.0) stg_qty
   FROM s WHERE type = 0 GROUP BY 1),
carton AS (SELECT item_number, location_id, hu_id, actual_qty, coalesce(sum(actual_qty) OVER (
     PARTITION BY item_number ORDER BY location_id, hu_id, actual_qty ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) before
   FROM s WHERE type = 0 AND regexp_matches(location_id, '^(BS-|RB-)') AND hu_id IS NOT NULL AND actual_qty > 0),
served AS (SELECT total.*, pm_qty, stg_qty, location_id, hu_id, actual_qty,
   row_number() OVER (PARTITION BY item_number, location_id, hu_id, actual_qty, before ORDER BY first_pick_at, wave_id) turn
   FROM carton JOIN pos USING (item_number) JOIN total USING (item_number)
   WHERE total_need > pm_qty AND total_need >= pm_qty + stg_qty + before)
SELECT wave_id, first_pick_at, ship_deadline, item_number, wave_need, total_need, pm_qty, stg_qty, location_id, hu_id, actual_qty
FROM served JOIN deadline USING (wave_id) WHERE turn = 1
