units AS (SELECT order_number, CAST(trunc(sum(qty)) AS BIGINT) u FROM l GROUP BY 1)
SELECT CAST(o.order_date AS DATE) order_date, o.status, CAST(count(*) AS BIGINT) orders, CAST(sum(u) AS BIGINT) units
FROM o JOIN im USING (order_number) LEFT JOIN units USING (order_number)
WHERE o.status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING') AND o.order_type NOT IN ('RT','RTV','SM') AND im.import_status <> 'E'
GROUP BY 1, 2
