parcel AS (SELECT hu.order_number, hu.hu_id, min(t.scan_ts) diverted_at FROM hu
   LEFT JOIN t ON t.hu_id = hu.hu_id AND t.tran_type = '611' GROUP BY 1, 2),
gone AS (SELECT order_number, max(diverted_at) left_at FROM parcel GROUP BY 1 HAVING count(*) = count(diverted_at)),
judged AS (SELECT CAST(latest_ship_date AS DATE) deadline_date, carrier_code,
   CASE WHEN left_at <= latest_ship_date THEN 'on_time' WHEN left_at IS NOT NULL THEN 'late' WHEN status = 'SHIPPED' THEN 'untracked'
     WHEN latest_ship_date < TIMESTAMP '2026-11-30 22:00:00' THEN 'overdue' ELSE 'pending' END outcome
   FROM o LEFT JOIN gone USING (order_number) WHERE latest_ship_date IS NOT NULL AND status <> 'CANCELLED')
SELECT deadline_date, carrier_code, count(*) orders, count(*) FILTER (WHERE outcome = 'on_time') on_time,
  count(*) FILTER (WHERE outcome = 'late') late, count(*) FILTER (WHERE outcome = 'untracked') untracked,
  count(*) FILTER (WHERE outcome = 'overdue') overdue, count(*) FILTER (WHERE outcome = 'pending') pending,
  count(*) FILTER (WHERE outcome = 'on_time') / nullif(count(*) FILTER (WHERE outcome IN ('on_time', 'late', 'overdue')), 0) on_time_rate
FROM judged GROUP BY 1, 2
