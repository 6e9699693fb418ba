ord AS (SELECT order_number FROM o WHERE order_type = 'ECOM' AND order_date >= TIMESTAMP '2026-11-02 00:00:00'),
rows_ AS (SELECT l.item_number, l.qty, p.pick_id, p.picked_quantity FROM l JOIN ord USING (order_number)
  LEFT JOIN p ON p.order_number = l.order_number AND p.line_number = l.line_number AND p.item_number = l.item_number
  LEFT JOIN im ON im.order_number = l.order_number AND im.carrier_code = 'FDE1'),
f AS (SELECT item_number, CAST(ceil(coalesce(sum(CASE WHEN pick_id IS NULL THEN qty ELSE 1 END), 0.0) / 28.0 * 3.0) AS DOUBLE) qty_needed
  FROM rows_ GROUP BY 1),
pos AS (SELECT item_number,
  coalesce(sum(actual_qty) FILTER (WHERE status = 'A' AND s.location_id SIMILAR TO '(AA|AB|AC|AD).*'), 0.0) pm_qty,
  coalesce(sum(actual_qty) FILTER (WHERE s.location_id LIKE 'BS-%'), 0.0) bs_qty,
  coalesce(sum(actual_qty) FILTER (WHERE s.location_id SIMILAR TO '(SC-|SV-|RB-).*'), 0.0) scrb_qty,
  coalesce(sum(actual_qty) FILTER (WHERE s.location_id SIMILAR TO '(CP|OS|RCV|RESTOCKER|CART|SFS|REC|TRANS|INV|RIM).*'), 0.0) stg_qty
  FROM s WHERE type = 0 GROUP BY 1),
sh AS (SELECT f.item_number, qty_needed, coalesce(pm_qty, 0.0) pm_qty, coalesce(bs_qty, 0.0) bs_qty,
  coalesce(scrb_qty, 0.0) scrb_qty, coalesce(stg_qty, 0.0) stg_qty FROM f LEFT JOIN pos USING (item_number)),
stg AS (SELECT item_number, hu_id, sum(actual_qty) stg_qty_check FROM s WHERE type = 0
  AND location_id SIMILAR TO '(CP|OS|RCV|RESTOCKER|CART|SFS|REC|TRANS|INV|RIM).*' GROUP BY 1, 2),
k AS (SELECT sh.*, pm_qty + bs_qty + scrb_qty + stg_qty total_qty, s.location_id, s.hu_id, s.actual_qty,
  CAST(row_number() OVER w AS INTEGER) pull_rank,
  sum(s.actual_qty) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) running_total
  FROM sh JOIN s ON s.item_number = sh.item_number AND s.type = 0 AND s.location_id SIMILAR TO '(BS-|SC-|SV-|RB-).*'
  WHERE qty_needed > pm_qty AND (bs_qty > 0 OR scrb_qty > 0)
  WINDOW w AS (PARTITION BY sh.item_number ORDER BY s.location_id, s.hu_id NULLS FIRST, s.actual_qty))
SELECT k.item_number, qty_needed, pm_qty, bs_qty, scrb_qty, stg_qty, total_qty, location_id, k.hu_id, actual_qty,
  pull_rank, running_total, 'PULL' replen, coalesce(stg.stg_qty_check, 0.0) stg_qty_check,
  CASE WHEN stg_qty >= qty_needed THEN 'EXCLUDE' ELSE 'INCLUDE' END staging_check,
  CASE WHEN location_id LIKE 'RB-%' THEN 'RIM' WHEN location_id LIKE 'SC-%' OR location_id LIKE 'SV-%' THEN 'SEVILLE'
       WHEN location_id LIKE 'BS-%' THEN 'SFS' END building, i.size
FROM k JOIN i ON i.item_number = k.item_number
LEFT JOIN stg ON stg.item_number = k.item_number AND stg.hu_id = k.hu_id
WHERE running_total - actual_qty + pm_qty <= qty_needed OR pull_rank = 1
