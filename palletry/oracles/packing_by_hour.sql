SELECT CAST(end_tran_date AS DATE) pack_date, CAST(hour(end_tran_time) AS INTEGER) "hour",
  CAST(count(DISTINCT order_number) AS BIGINT) orders_packed, sum(tran_qty) units_packed
FROM t WHERE tran_type = '317' AND employee_id IN (SELECT id FROM e)
  AND CAST(end_tran_date AS DATE) BETWEEN DATE '2026-11-28' AND DATE '2026-11-30' AND hour(end_tran_time) BETWEEN 0 AND 3
GROUP BY 1, 2
