SELECT order_number, pick_id, status, item_number, ilpn,
  CAST(row_number() OVER (PARTITION BY ilpn ORDER BY item_number, pick_id) AS INTEGER) duplicates, container_id
FROM p WHERE ilpn LIKE 'IL0000000%'
