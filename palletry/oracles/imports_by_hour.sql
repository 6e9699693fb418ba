today AS (SELECT DISTINCT order_number FROM im WHERE import_status = 'P' AND CAST(inserted_at AS DATE) = DATE '2026-11-30')
SELECT CAST(hour(il.inserted_at) AS INTEGER) AS "hour", count(DISTINCT order_number) orders_imported, sum(qty) units_imported
FROM il JOIN today USING (order_number) GROUP BY 1
