ord AS (SELECT * FROM o WHERE order_type = 'ECOM'
   AND status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING')),
imp AS (SELECT * FROM im WHERE import_status <> 'E' AND carrier_code IN ('FDE1','INE_PP','INE_UP','INE','1DAY')
   AND inserted_at BETWEEN TIMESTAMP '2026-11-29 13:00:00' AND TIMESTAMP '2026-11-30 13:10:00'),
rows_ AS (SELECT l.order_number, l.item_number, l.qty, p.pick_id, p.picked_quantity, imp.carrier_code
  FROM l JOIN ord USING (order_number)
  JOIN imp ON imp.order_number = l.order_number
  LEFT JOIN p ON p.order_number = l.order_number AND p.line_number = l.line_number AND p.item_number = l.item_number),
d AS (SELECT item_number, coalesce(sum(CASE WHEN pick_id IS NULL THEN qty ELSE 1 END), 0.0) order_qty,
  coalesce(sum(picked_quantity), 0.0) picked_qty,
  count(DISTINCT CASE WHEN carrier_code IN ('INE','1DAY') THEN order_number END) expedited_orders FROM rows_ GROUP BY 1),
pos AS (SELECT item_number,
  coalesce(sum(actual_qty) FILTER (WHERE s.location_id SIMILAR TO '(AA|AB|AC|AD).*'), 0.0) pm_qty,
  coalesce(sum(actual_qty) FILTER (WHERE s.location_id LIKE 'BS-%'), 0.0) bs_qty,
  coalesce(sum(actual_qty) FILTER (WHERE s.location_id SIMILAR TO '(SC-|SV-|RB-).*'), 0.0) scrb_qty,
  coalesce(sum(actual_qty) FILTER (WHERE s.location_id SIMILAR TO '(CP|OS|RCV|RESTOCKER|CART|SFS|REC|TRANS|INV|RIM).*'), 0.0) stg_qty
  FROM s WHERE type = 0 GROUP BY 1),
sh AS (SELECT d.item_number, order_qty, picked_qty, order_qty - picked_qty qty_needed, expedited_orders,
  coalesce(pm_qty, 0.0) pm_qty, coalesce(bs_qty, 0.0) bs_qty, coalesce(scrb_qty, 0.0) scrb_qty, coalesce(stg_qty, 0.0) stg_qty
  FROM d LEFT JOIN pos USING (item_number)),
k AS (SELECT sh.*, pm_qty + bs_qty + scrb_qty total_qty, s.location_id, s.hu_id, s.actual_qty, s.status, s.type,
  CAST(row_number() OVER w AS INTEGER) pull_rank,
  sum(s.actual_qty) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) running_total
  FROM sh JOIN s ON s.item_number = sh.item_number AND s.type = 0 AND s.location_id SIMILAR TO '(BS-|SC-|SV-|RB-).*'
  WHERE qty_needed > 0 AND qty_needed > pm_qty AND bs_qty + scrb_qty > 0
  WINDOW w AS (PARTITION BY sh.item_number ORDER BY s.location_id, s.hu_id NULLS FIRST, s.actual_qty))
SELECT k.item_number, order_qty, picked_qty, qty_needed, pm_qty, bs_qty, scrb_qty, stg_qty, total_qty, location_id, hu_id,
  actual_qty, k.status, k.type, expedited_orders, pull_rank, running_total, 'PULL' replen,
  CASE WHEN upper(trim(i.size)) = 'OS' THEN 'OS' ELSE 'NOT OS' END size_class,
  CASE WHEN pm_qty < qty_needed AND expedited_orders > 0 THEN 'Critical' WHEN pm_qty < qty_needed THEN 'Urgent'
       WHEN pm_qty = qty_needed THEN 'Demand' ELSE 'Proactive' END replen_status, i.size,
  CASE WHEN location_id LIKE 'RB-%' THEN 'RIM' WHEN location_id LIKE 'SC-%' OR location_id LIKE 'SV-%' THEN 'SEVILLE'
       WHEN location_id LIKE 'BS-%' THEN 'SFS' END building, i.style, i.color
FROM k JOIN i ON i.item_number = k.item_number
WHERE running_total - actual_qty + pm_qty <= qty_needed
