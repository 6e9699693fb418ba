ord AS (SELECT * FROM o WHERE status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING','ERROR')
   AND order_type IN ('ECOM','SM','EO','RT','SALES ORDER','TRANSFER ORDER')),
picked AS (SELECT order_number, line_number, item_number, sum(coalesce(picked_quantity, 0)) q FROM p
   WHERE status <> 'CANCELLED' GROUP BY ALL),
need AS (SELECT ord.order_number, latest_ship_date, order_date, l.item_number,
   sum(greatest(coalesce(l.qty, 0) - coalesce(l.cancel_qty, 0) - coalesce(l.bo_qty, 0) - coalesce(picked.q, 0), 0)) need
   FROM ord JOIN l USING (order_number) LEFT JOIN picked ON picked.order_number = l.order_number
     AND picked.line_number = l.line_number AND picked.item_number = l.item_number GROUP BY ALL),
usable AS (SELECT item_number, greatest(sum(actual_qty), 0) qty FROM s WHERE type = 0
   AND NOT regexp_matches(location_id, '^(LOST|OUT|PACKRES|RTV|SEVDON|SHIP|PICKCONVEYOR)')
   AND NOT regexp_matches(location_id, 'DAM|PRS|RMA|PHOTOLAB|RECSTAGE|REC-HOLD|PICKMODIC-STAGE') GROUP BY 1),
claims AS (SELECT need.*, greatest(least(need, coalesce(usable.qty, 0) - coalesce(sum(need) OVER (
     PARTITION BY need.item_number ORDER BY latest_ship_date NULLS LAST, order_date, order_number
     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)), 0) filled
   FROM need LEFT JOIN usable ON usable.item_number = need.item_number)
SELECT order_number, latest_ship_date, sum(need) units_needed, sum(filled) units_filled,
  count(*) FILTER (WHERE filled < need) short_items,
  CASE WHEN count(*) FILTER (WHERE filled < need) = 0 THEN 'COMPLETE' WHEN sum(filled) = 0 THEN 'NONE' ELSE 'PARTIAL' END outcome
FROM claims GROUP BY 1, 2
