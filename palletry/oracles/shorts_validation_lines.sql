ord AS (SELECT order_number FROM o WHERE order_type IN ('SM','EO','ECOM')
   AND status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING')
   AND wcs_status IN ('R','M','P','S','A','C') AND CAST(order_date AS DATE) = DATE '2026-11-30'),
lines_ AS (SELECT l.order_number, l.item_number, CAST(count(l.qty) AS DOUBLE) order_qty, sum(p.picked_quantity) picked_qty
  FROM l JOIN ord USING (order_number)
  JOIN p ON p.order_number = l.order_number AND p.line_number = l.line_number AND p.item_number = l.item_number
  WHERE p.status <> 'CANCELLED' GROUP BY 1, 2),
inv AS (SELECT item_number,
  sum(actual_qty) FILTER (WHERE type = 0 AND location_id NOT LIKE 'LOST%' AND (
      location_id SIMILAR TO '(BS|AA|AB|AC|AD|CP|0|1|INV1|INV2|PICKMOD|RCV|RESTOCKER|SC|SV).*'
      OR location_id SIMILAR TO '.*(STAGE|OS|RB|TRAN).*')) active_inv,
  sum(actual_qty) FILTER (WHERE type IN (-1, -80, -85) AND location_id NOT LIKE 'LOST%' AND (
      location_id SIMILAR TO '(BS|AA|AB|AC|AD|CP|0|1|INV|PICKMOD|RCV|RESTOCKER|SC|SV).*'
      OR location_id SIMILAR TO '.*(STAGE|OS|RB|TRAN).*')) problem_stock,
  sum(actual_qty) FILTER (WHERE type IN (0, -1, -85)
      AND NOT (location_id SIMILAR TO '(LOST|OUT|PACKRES|RTV|SEVDON|SHIP|PICK).*' OR location_id SIMILAR TO '.*(DAM|PRS).*')) inv_qty
  FROM s GROUP BY 1)
SELECT order_number, item_number, order_qty, picked_qty, order_qty - picked_qty qty_needed,
  coalesce(active_inv, 0.0) active_inv, coalesce(problem_stock, 0.0) problem_stock, coalesce(inv_qty, 0.0) inv_qty
FROM lines_ LEFT JOIN inv USING (item_number)
WHERE order_qty - picked_qty > 0 AND coalesce(active_inv, 0.0) = 0 AND coalesce(problem_stock, 0.0) > 0
