SELECT o.status, o.order_type, CAST(count(DISTINCT o.order_number) AS BIGINT) order_count, sum(l.qty) qty
FROM o JOIN l USING (order_number)
WHERE o.order_type = 'RT' AND o.status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING','PICKED')
  AND l.qty > coalesce(l.cancel_qty, 0) + coalesce(l.bo_qty, 0)
GROUP BY 1, 2
