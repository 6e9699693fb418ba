demand AS (SELECT l.item_number, CAST(o.order_date AS DATE) d, sum(coalesce(l.qty, 0)) q FROM l JOIN o USING (order_number)
   WHERE o.order_type = 'ECOM' GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-10-29', DATE '2026-11-23', INTERVAL 1 DAY)) AS DATE) d),
replay AS (SELECT item_number, days.d,
   ceil(coalesce(sum(q) FILTER (WHERE demand.d BETWEEN days.d - 28 AND days.d - 1), 0) * 7 / 28) forecast,
   coalesce(sum(q) FILTER (WHERE demand.d BETWEEN days.d AND days.d + 6), 0) actual
   FROM demand CROSS JOIN days GROUP BY ALL)
SELECT item_number, sum(forecast) forecast_units, sum(actual) actual_units, avg(abs(forecast - actual)) mean_abs_error,
  avg(forecast - actual) bias, count(*) FILTER (WHERE forecast < actual) short_days
FROM replay GROUP BY 1 HAVING max(greatest(forecast, actual)) > 0
