WITH
im AS (SELECT upper(rtrim(order_number)) order_number, order_date, upper(trim(order_type)) order_type,
        upper(trim(carrier_code)) carrier_code, upper(trim(pre_paid)) pre_paid, upper(trim(import_status)) import_status,
        inserted_at, CAST(order_date AS DATE) import_date FROM wh_import),
o AS (SELECT upper(rtrim(order_number)) order_number, CAST(order_date AS DATE) import_date,
        upper(trim(order_type)) order_type FROM wh_order),
v AS (SELECT order_number, order_date, order_type, carrier_code, pre_paid, import_status, inserted_at, import_date,
        count(*) copies FROM im GROUP BY ALL),
rows_per_day AS (SELECT import_date, sum(copies) imports, sum(copies - 1) exact_repeats,
        sum(CASE WHEN import_status = 'E' THEN copies ELSE 0 END) errors FROM v GROUP BY 1),
orph AS (SELECT import_date, count(DISTINCT order_number) orphans FROM im
        WHERE order_number NOT IN (SELECT order_number FROM o WHERE order_number IS NOT NULL) GROUP BY 1),
multi AS (SELECT order_number FROM v GROUP BY 1 HAVING count(*) > 1),
re AS (SELECT import_date, count(DISTINCT order_number) reimported_orders FROM v
        WHERE order_number IN (SELECT order_number FROM multi) GROUP BY 1),
wo AS (SELECT import_date, count(*) orders_without_import FROM o
        WHERE (order_type IS NULL OR order_type <> 'TRANSFER ORDER')
          AND NOT EXISTS (SELECT 1 FROM im WHERE im.order_number = o.order_number) GROUP BY 1),
days AS (SELECT import_date FROM im UNION SELECT import_date FROM wo)
SELECT d.import_date, CAST(coalesce(imports, 0) AS BIGINT) imports, CAST(coalesce(exact_repeats, 0) AS BIGINT) exact_repeats,
  CAST(coalesce(orphans, 0) AS BIGINT) orphans, CAST(coalesce(errors, 0) AS BIGINT) errors,
  CAST(coalesce(reimported_orders, 0) AS BIGINT) reimported_orders,
  CAST(coalesce(orders_without_import, 0) AS BIGINT) orders_without_import
FROM days d LEFT JOIN rows_per_day r ON r.import_date IS NOT DISTINCT FROM d.import_date
LEFT JOIN orph ON orph.import_date IS NOT DISTINCT FROM d.import_date
LEFT JOIN re ON re.import_date IS NOT DISTINCT FROM d.import_date
LEFT JOIN wo ON wo.import_date IS NOT DISTINCT FROM d.import_date
