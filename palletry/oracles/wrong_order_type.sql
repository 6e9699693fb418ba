SELECT upper(rtrim(order_number)) order_number, order_date, order_type, upper(trim(status)) status,
  '''' || upper(rtrim(order_number)) || ''',' quoted_key
FROM wh_order WHERE upper(trim(status)) NOT IN ('SHIPPED','PACKED','CANCELLED','SHIPPING')
  AND upper(trim(order_type)) NOT IN ('ECOM','EMP','RTV','RT','SM')
