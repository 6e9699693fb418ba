sc AS (SELECT t.order_number, t.line_number, t.scan_ts FROM t JOIN o USING (order_number)
   WHERE t.tran_type = '317' AND t.scan_ts BETWEEN TIMESTAMP '2026-11-30 17:00:00' AND TIMESTAMP '2026-12-01 04:00:00'
     AND o.order_type <> 'RTV' AND o.status NOT IN ('CANCELLED','ERROR')),
inst AS (SELECT sc.scan_ts, count(DISTINCT sc.order_number) n_o, count(DISTINCT p.ilpn) n_u FROM sc
   LEFT JOIN p ON p.order_number = sc.order_number AND p.line_number = sc.line_number AND p.packed_quantity > 0
   GROUP BY 1)
SELECT CAST(scan_ts AS DATE) pack_date, CAST(hour(scan_ts) AS INTEGER) "hour", CAST(sum(n_u) AS BIGINT) units_packed,
  CAST(sum(n_o) AS BIGINT) orders_packed FROM inst GROUP BY 1, 2
