SELECT order_number, order_date, latest_ship_date, priority, status, carrier_code FROM o
WHERE status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING','RELEASED')
  AND order_type NOT IN ('RT','RTV','SM')
ORDER BY latest_ship_date ASC NULLS FIRST, priority DESC NULLS LAST, order_number LIMIT 700000
