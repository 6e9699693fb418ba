ord AS (SELECT order_number, order_date FROM o WHERE order_type IN ('SM','EO','ECOM')
   AND status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING','ERROR') AND wcs_status IN ('R','M','P','S','A')
   AND CAST(order_date AS DATE) BETWEEN DATE '2026-11-28' AND DATE '2026-11-30'),
lines_ AS (SELECT l.order_number, l.item_number, CAST(count(l.qty) AS DOUBLE) order_qty, sum(p.picked_quantity) picked_qty
  FROM l JOIN ord USING (order_number)
  JOIN p ON p.order_number = l.order_number AND p.line_number = l.line_number AND p.item_number = l.item_number
  WHERE p.status <> 'CANCELLED' GROUP BY 1, 2),
inv AS (SELECT item_number, sum(actual_qty) inv_qty FROM s WHERE type = 0
  AND NOT (location_id SIMILAR TO '(LOST|OUT|PACKRES|RTV|SEVDON|SHIP|PICKCONVEYOR).*'
           OR location_id SIMILAR TO '.*(DAM|PRS|RMA|PHOTOLAB|RECSTAGE|REC-HOLD|PICKMODIC-STAGE).*')
  GROUP BY 1)
SELECT lines_.order_number, ord.order_date, lines_.item_number, order_qty, picked_qty, order_qty - picked_qty qty_needed,
  coalesce(inv_qty, 0.0) inv_qty
FROM lines_ JOIN ord USING (order_number) LEFT JOIN inv USING (item_number)
WHERE order_qty - picked_qty > 0 AND coalesce(inv_qty, 0.0) = 0
