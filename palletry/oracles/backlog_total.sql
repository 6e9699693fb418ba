SELECT CAST(count(DISTINCT o.order_number) AS BIGINT) order_count, sum(l.qty) total_units
FROM o JOIN l ON o.order_number = l.order_number AND o.wh_id = l.wh_id
WHERE o.status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING','ERROR') AND o.order_type NOT IN ('RT','RTV','SM','TRANSFER ORDER')
  AND l.qty > coalesce(l.cancel_qty, 0) + coalesce(l.bo_qty, 0)
