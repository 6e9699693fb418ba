SELECT min(trim(order_number)) first_order_number, max(trim(order_number)) last_order_number
FROM o WHERE CAST(order_date AS DATE) = DATE '2026-11-29'
  AND order_number NOT LIKE '%RTV%' AND order_number NOT LIKE '%TO%' AND order_number NOT LIKE '%SO%'
  AND status NOT IN ('SHIPPED','CANCELLED','PACKED','ERROR','PROCESSING','SHIPPING')
