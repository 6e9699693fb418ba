ord AS (SELECT order_number, CAST(order_date AS DATE) order_date FROM o
   WHERE status NOT IN ('CANCELLED','SHIPPED','PACKED') AND CAST(order_date AS DATE) > DATE '2026-11-15'),
lp AS (SELECT * FROM p WHERE status <> 'CANCELLED' AND order_number IN (SELECT order_number FROM ord)),
pl AS (SELECT order_number, sum(planned_quantity) planned_qty FROM lp GROUP BY 1),
tm AS (SELECT lp.order_number, sum(s.actual_qty) tm_qty, max(s.location_id) tm_location, max(s.hu_id) tm_tote
   FROM s JOIN lp ON s.type = lp.pick_id WHERE s.location_id LIKE 'PRS%' GROUP BY 1)
SELECT pl.order_number, planned_qty, tm_qty, tm_location, tm_tote, ord.order_date
FROM pl JOIN tm USING (order_number) JOIN ord USING (order_number) WHERE tm_qty > 0
