WITH
o AS (SELECT upper(rtrim(order_number)) order_number, order_date FROM wh_order WHERE upper(trim(status)) = 'RELEASED'),
p AS (SELECT pick_id, upper(rtrim(order_number)) order_number, upper(rtrim(item_number)) item_number, planned_quantity,
        coalesce(planned_quantity, 0.0) units FROM wh_pick
      WHERE upper(trim(status)) = 'RELEASED' AND picked_quantity = 0),
q AS (SELECT p.*, sum(units) OVER (PARTITION BY item_number ORDER BY o.order_date NULLS FIRST, pick_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) units_to
      FROM p JOIN o USING (order_number)),
s AS (SELECT DISTINCT upper(rtrim(item_number)) item_number, upper(rtrim(location_id)) location_id,
        upper(rtrim(hu_id)) hu_id, actual_qty, upper(trim(status)) status, type FROM wh_stock),
f AS (SELECT item_number, location_id, hu_id, actual_qty,
        sum(actual_qty) OVER (PARTITION BY item_number ORDER BY location_id, hu_id NULLS FIRST, actual_qty
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) stock_to
      FROM s WHERE type = 0 AND status = 'A' AND actual_qty > 0 AND location_id SIMILAR TO '(AA|AB|AC|AD).*'),
tot AS (SELECT item_number, sum(actual_qty) face_total FROM f GROUP BY 1)
SELECT q.pick_id, q.order_number, q.item_number, q.planned_quantity, f.location_id, f.hu_id,
  q.units_to <= coalesce(tot.face_total, 0.0) filled
FROM q LEFT JOIN f ON f.item_number = q.item_number AND f.stock_to - f.actual_qty <= q.units_to - q.units
  AND q.units_to - q.units < f.stock_to
LEFT JOIN tot ON tot.item_number = q.item_number
