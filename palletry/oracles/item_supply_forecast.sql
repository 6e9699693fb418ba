ord AS (SELECT order_number FROM o WHERE order_type = 'ECOM'
   AND order_date >= TIMESTAMP '2026-11-02 00:00:00' AND order_date <= TIMESTAMP '2026-11-30 22:00:00'),
rows_ AS (SELECT l.item_number, l.qty, p.pick_id, p.picked_quantity FROM l JOIN ord USING (order_number)
  LEFT JOIN p ON p.order_number = l.order_number AND p.line_number = l.line_number AND p.item_number = l.item_number
  LEFT JOIN im ON im.order_number = l.order_number AND im.carrier_code = 'FDE1')
SELECT item_number, order_qty, picked_qty, CAST(ceil(order_qty / 28.0 * 7.0) AS DOUBLE) forecast_qty FROM
 (SELECT item_number, coalesce(sum(CASE WHEN pick_id IS NULL THEN qty ELSE 1 END), 0.0) order_qty,
   coalesce(sum(picked_quantity), 0.0) picked_qty FROM rows_ GROUP BY 1) WHERE order_qty > 0
