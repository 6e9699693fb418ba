st AS (SELECT item_number,
   sum(actual_qty) FILTER (WHERE (s.location_id SIMILAR TO '(AA|AB|AC|AD).*')) pick_inv,
   sum(actual_qty) FILTER (WHERE location_id SIMILAR TO '(BS|SC|SV|RCV).*') bulk_inv,
   sum(actual_qty) FILTER (WHERE location_id SIMILAR TO '(SC|SV|RB).*') offsite_inv
   FROM s WHERE type = 0 AND status = 'A' GROUP BY 1),
dm AS (SELECT l.item_number, sum(l.qty) / 28.0 * 10.0 supply_qty FROM l JOIN o USING (order_number)
   WHERE o.order_date >= TIMESTAMP '2026-11-30 22:00:00' - INTERVAL 28 DAY AND o.order_type NOT IN ('SM','RTV') GROUP BY 1)
SELECT i.item_number, coalesce(pick_inv, 0.0) pick_inv, coalesce(bulk_inv, 0.0) bulk_inv, coalesce(offsite_inv, 0.0) offsite_inv,
  coalesce(supply_qty, 0.0) supply_qty, i.variant_id
FROM i LEFT JOIN st USING (item_number) LEFT JOIN dm USING (item_number)
