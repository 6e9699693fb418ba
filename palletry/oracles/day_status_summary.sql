SELECT DATE '2026-11-29' order_date, CAST(count(DISTINCT o.order_number) AS BIGINT) order_count,
  sum(l.qty) pick_qty, o.status
FROM o JOIN im USING (order_number) JOIN l USING (order_number)
WHERE CAST(o.order_date AS DATE) = DATE '2026-11-29' AND o.order_number NOT LIKE 'SO%'
  AND o.order_type NOT IN ('RT','RTV','SM','TRANSFER ORDER') AND im.import_status <> 'E'
GROUP BY o.status
