ord AS (SELECT order_number, CAST(order_date AS DATE) order_date FROM o
   WHERE CAST(order_date AS DATE) = DATE '2026-11-29' AND status NOT IN ('SHIPPED','PACKED','CANCELLED','LOADED','S')
     AND order_number NOT LIKE 'RTV%' AND order_number NOT LIKE 'TO%' AND order_number NOT LIKE 'SO%'),
f AS (SELECT * FROM (SELECT item_number, location_id, hu_id, actual_qty,
   row_number() OVER (PARTITION BY item_number ORDER BY location_id, hu_id NULLS FIRST, actual_qty) rk
   FROM s WHERE status = 'A' AND actual_qty > 0 AND location_id SIMILAR TO '(AA|AB|AC|AD).*') WHERE rk = 1)
SELECT ord.order_date, p.order_number, f.hu_id, f.location_id, p.pick_id, p.item_number, p.ilpn, p.status, p.planned_quantity, f.actual_qty
FROM p JOIN ord USING (order_number) JOIN f ON f.item_number = p.item_number
WHERE p.ilpn IS NOT NULL AND p.status <> 'CANCELLED'
