imp AS (SELECT order_number, min(inserted_at) imported_at FROM im WHERE import_status <> 'E' GROUP BY 1),
sc AS (SELECT order_number, min(scan_ts) FILTER (WHERE tran_type = '610') first_match,
   min(scan_ts) FILTER (WHERE tran_type = '317') first_pack FROM t GROUP BY 1),
dv AS (SELECT upper(rtrim(h.control_number)) order_number, min(t.scan_ts) first_divert FROM t
   JOIN wh_handling_unit h ON upper(rtrim(h.hu_id)) = t.hu_id WHERE t.tran_type = '611' GROUP BY 1)
SELECT o.order_number, o.order_date, imported_at, first_match, first_pack, first_divert,
  epoch_us(imported_at - o.order_date) / 60000000.0 import_minutes, epoch_us(first_match - o.order_date) / 60000000.0 match_minutes,
  epoch_us(first_pack - o.order_date) / 60000000.0 pack_minutes, epoch_us(first_divert - o.order_date) / 60000000.0 divert_minutes
FROM o LEFT JOIN imp USING (order_number) LEFT JOIN sc USING (order_number) LEFT JOIN dv USING (order_number)
