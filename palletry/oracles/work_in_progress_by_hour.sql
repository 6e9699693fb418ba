stage AS (SELECT order_number, min(scan_ts) FILTER (WHERE tran_type = '610') matched, min(scan_ts) FILTER (WHERE tran_type = '317') packed,
   min(scan_ts) FILTER (WHERE tran_type = '611') gone_at FROM t WHERE order_number IS NOT NULL GROUP BY 1),
units AS (SELECT order_number, sum(coalesce(qty, 0)) units FROM l GROUP BY 1),
ord AS (SELECT order_date, matched, packed, gone_at, coalesce(units, 0) units FROM o LEFT JOIN stage USING (order_number)
   LEFT JOIN units USING (order_number) WHERE status <> 'CANCELLED' AND (status <> 'SHIPPED' OR gone_at IS NOT NULL)),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2026-10-01 00:00:00', TIMESTAMP '2026-11-30 22:00:00', INTERVAL 1 HOUR)) hour_at),
placed AS (SELECT hour_at, units, CASE WHEN gone_at <= hour_at THEN 'gone' WHEN packed <= hour_at THEN 'ship'
   WHEN matched <= hour_at THEN 'pack' WHEN order_date IS NOT NULL THEN 'match' END stage FROM hours LEFT JOIN ord ON order_date <= hour_at)
SELECT hour_at, count(*) FILTER (WHERE stage = 'match') to_match, count(*) FILTER (WHERE stage = 'pack') to_pack,
  count(*) FILTER (WHERE stage = 'ship') to_ship, count(*) FILTER (WHERE stage = 'gone') gone,
  coalesce(sum(units) FILTER (WHERE stage <> 'gone'), 0.0) open_units
FROM placed GROUP BY 1
