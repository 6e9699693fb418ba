joined AS (SELECT o.order_number, o.status, o.order_date, o.carrier_code, o.wcs_status, im.carrier_code import_carrier,
   im.order_type import_type, mt.matched_date, sum(l.qty) pick_qty
   FROM o JOIN im ON im.order_number = o.order_number AND im.import_status <> 'E'
   LEFT JOIN l ON l.order_number = o.order_number LEFT JOIN mt ON mt.order_number = o.order_number
   WHERE CAST(o.order_date AS DATE) = DATE '2026-11-29' AND o.order_number NOT LIKE 'SO%'
     AND o.order_type NOT IN ('RT','RTV','SM','TRANSFER ORDER')
     AND o.status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING')
   GROUP BY ALL),
shown AS (SELECT * FROM joined QUALIFY row_number() OVER (PARTITION BY order_number
   ORDER BY matched_date DESC NULLS LAST, import_carrier, import_type) = 1)
SELECT order_number, pick_qty, status, order_date, carrier_code order_carrier_code, import_carrier import_carrier_code,
  matched_date, import_type order_type, '''' || order_number || ''',' quoted_key, order_number || ',' comma_key,
  CASE wcs_status WHEN 'A' THEN 'Prioritized' WHEN 'R' THEN 'Released' WHEN 'S' THEN 'Sorter Chute'
    WHEN 'P' THEN 'Problem Res' WHEN 'C' THEN 'Complete'
    WHEN 'M' THEN CASE WHEN pick_qty > 1 THEN 'Matching' WHEN pick_qty <= 1 THEN 'Complete' END END control_status,
  CASE WHEN pick_qty = 1 THEN 'Single' ELSE 'Multi' END single_multi
FROM shown
