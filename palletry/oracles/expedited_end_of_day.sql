units AS (SELECT order_number, sum(qty) u FROM l GROUP BY 1)
SELECT o.status, CAST(count(*) AS BIGINT) order_count, sum(u) units_sum
FROM o JOIN im USING (order_number) LEFT JOIN units USING (order_number)
WHERE o.order_number NOT LIKE 'SO%' AND o.order_number NOT LIKE 'RTV%' AND o.order_number NOT LIKE 'TO%'
  AND o.order_type NOT LIKE 'SM%' AND im.import_status <> 'E' AND im.inserted_at BETWEEN TIMESTAMP '2026-11-29 13:00:00' AND TIMESTAMP '2026-11-30 13:10:00' AND im.carrier_code IN ('FDE1','1DAY') AND o.status NOT IN ('RATEFAIL','RATING') GROUP BY 1
