WITH
o AS (SELECT upper(rtrim(order_number)) order_number, order_date, upper(trim(status)) status FROM wh_order
      WHERE upper(trim(status)) NOT IN ('CANCELLED', 'SHIPPED', 'PACKED')),
p AS (SELECT pick_id, upper(rtrim(order_number)) order_number, upper(trim(status)) status, planned_quantity FROM wh_pick
      WHERE upper(trim(status)) <> 'CANCELLED'),
s AS (SELECT DISTINCT upper(rtrim(item_number)) item_number, upper(rtrim(location_id)) location_id,
        upper(rtrim(hu_id)) hu_id, actual_qty, upper(trim(status)) status, type FROM wh_stock),
loc AS (SELECT upper(rtrim(location_id)) location_id, upper(trim(type)) loc_type FROM wh_location),
committed AS (SELECT p.order_number, s.location_id, s.hu_id, s.actual_qty, loc.loc_type
   FROM s JOIN p ON s.type = p.pick_id JOIN o ON o.order_number = p.order_number
   LEFT JOIN loc ON loc.location_id = s.location_id
   WHERE o.status NOT IN ('PROCESSING', 'SHIPPING')),
tm AS (SELECT order_number, sum(actual_qty) tm_qty, max(location_id) tm_location, max(hu_id) tm_tote
   FROM committed WHERE location_id LIKE 'PRS%' GROUP BY 1),
mu AS (SELECT order_number, sum(actual_qty) other_qty, max(location_id) mu_location_max, min(location_id) mu_location_min
   FROM committed WHERE loc_type = 'E' AND location_id NOT LIKE 'PRS%' AND order_number NOT LIKE 'RTV%' GROUP BY 1),
planned AS (SELECT order_number, sum(planned_quantity) planned_qty FROM p JOIN o USING (order_number) GROUP BY 1)
SELECT CAST(o.order_date AS DATE) order_date, o.order_number, planned.planned_qty, tm.tm_qty, tm.tm_location, tm.tm_tote,
  mu.other_qty, mu.mu_location_max, mu.mu_location_min
FROM planned JOIN o USING (order_number) LEFT JOIN tm USING (order_number) LEFT JOIN mu USING (order_number)
