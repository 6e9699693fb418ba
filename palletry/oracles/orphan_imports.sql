SELECT CAST(order_date AS DATE) order_date, CAST(count(DISTINCT order_number) AS BIGINT) orphan_orders
FROM im WHERE order_type = 'ECOMMERCE ORDER'
  AND inserted_at > TIMESTAMP '2026-11-30 22:00:00' - INTERVAL 7 DAY AND inserted_at < TIMESTAMP '2026-11-30 22:00:00' - INTERVAL 1771200 MILLISECOND
  AND order_number NOT IN (SELECT order_number FROM o WHERE order_number IS NOT NULL)
GROUP BY 1
