bk AS (SELECT CAST(o.order_date AS DATE) d, count(DISTINCT o.order_number) bo, sum(l.qty) bu
   FROM o JOIN l USING (order_number) WHERE o.status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING','ERROR') AND o.order_type NOT IN ('RT','RTV','SM','TRANSFER ORDER')
   AND l.qty > coalesce(l.cancel_qty, 0) + coalesce(l.bo_qty, 0) GROUP BY 1),
sm AS (SELECT CAST(order_date AS DATE) d, count(DISTINCT order_number) n FROM o WHERE order_type = 'SM' AND status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING','ERROR') GROUP BY 1),
alls AS (SELECT CAST(order_date AS DATE) d, count(DISTINCT order_number) n FROM o WHERE order_type NOT IN ('RT','RTV','TRANSFER ORDER') GROUP BY 1),
pr AS (SELECT CAST(order_date AS DATE) d, count(DISTINCT order_number) n FROM im WHERE order_type = 'ECOMMERCE ORDER'
   AND inserted_at > TIMESTAMP '2026-11-30 22:00:00' - INTERVAL 7 DAY AND inserted_at < TIMESTAMP '2026-11-30 22:00:00' - INTERVAL 1771200 MILLISECOND
   AND order_number NOT IN (SELECT order_number FROM o WHERE order_number IS NOT NULL) GROUP BY 1)
SELECT alls.d order_date, CAST(coalesce(bo, 0) AS BIGINT) backlog_orders, coalesce(bu, 0.0) backlog_units,
  CAST(coalesce(sm.n, 0) AS BIGINT) sm_orders, CAST(alls.n AS BIGINT) all_orders, CAST(coalesce(pr.n, 0) AS BIGINT) problem_orders
FROM alls LEFT JOIN bk ON bk.d = alls.d LEFT JOIN sm ON sm.d = alls.d LEFT JOIN pr ON pr.d = alls.d
WHERE coalesce(bo, 0) > 0 OR coalesce(sm.n, 0) > 0
