SELECT o.status, CAST(count(DISTINCT o.order_number) AS BIGINT) order_count
FROM o JOIN im USING (order_number)
WHERE o.order_number NOT LIKE 'SO%' AND o.order_number NOT LIKE 'RTV%' AND o.order_number NOT LIKE 'TO%'
  AND o.order_type NOT LIKE 'SM%' AND im.import_status <> 'E' AND im.inserted_at BETWEEN TIMESTAMP '2026-11-29 13:00:00' AND TIMESTAMP '2026-11-30 13:10:00' AND im.carrier_code IN ('FDE1','1DAY','DHLEP','INE') GROUP BY 1
