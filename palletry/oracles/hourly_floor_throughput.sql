ev AS (
  SELECT date_trunc('hour', inserted_at) h, 'import' k, order_number, NULL::DOUBLE q FROM (SELECT DISTINCT upper(rtrim(order_number)) order_number,
    order_date, upper(trim(order_type)) order_type, upper(trim(carrier_code)) carrier_code, upper(trim(pre_paid)) pre_paid,
    upper(trim(import_status)) import_status, inserted_at FROM wh_import) WHERE import_status <> 'E'
  UNION ALL SELECT date_trunc('hour', scan_ts) h, tran_type k, order_number, tran_qty q FROM (SELECT DISTINCT ON (tran_log_id) * FROM t)
  WHERE tran_type IN ('610','317','611','202'))
SELECT h hour_start, CAST(count(*) FILTER (WHERE k = 'import') AS BIGINT) imports,
  CAST(count(DISTINCT order_number) FILTER (WHERE k = 'import') AS BIGINT) orders_imported,
  CAST(count(*) FILTER (WHERE k = '610') AS BIGINT) matches, CAST(count(*) FILTER (WHERE k = '317') AS BIGINT) packs,
  coalesce(sum(q) FILTER (WHERE k = '317'), 0.0) units_packed, CAST(count(*) FILTER (WHERE k = '611') AS BIGINT) diverts,
  CAST(count(*) FILTER (WHERE k = '202') AS BIGINT) drops FROM ev GROUP BY 1
