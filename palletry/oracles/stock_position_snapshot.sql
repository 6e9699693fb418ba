SELECT DATE '2026-11-30' snapshot_date, item_number,
  coalesce(sum(actual_qty) FILTER (WHERE type = 0 AND status = 'A' AND (s.location_id SIMILAR TO '(AA|AB|AC|AD).*')), 0.0) pm_qty,
  coalesce(sum(actual_qty) FILTER (WHERE type = 0 AND s.location_id LIKE 'BS-%'), 0.0) bs_qty,
  coalesce(sum(actual_qty) FILTER (WHERE type = 0 AND s.location_id SIMILAR TO '(SC-|SV-|RB-).*'), 0.0) scrb_qty,
  coalesce(sum(actual_qty) FILTER (WHERE type = 0 AND ((s.location_id SIMILAR TO '(CP|OS|RCV|RESTOCKER|CART|SFS|REC|TRANS|INV|RIM).*') OR s.location_id SIMILAR TO '[1-9].*')), 0.0) stg_qty,
  coalesce(sum(actual_qty) FILTER (WHERE type = 0 AND status = 'A' AND (s.location_id SIMILAR TO '(AA|AB|AC|AD).*')), 0.0)
   + coalesce(sum(actual_qty) FILTER (WHERE type = 0 AND s.location_id LIKE 'BS-%'), 0.0)
   + coalesce(sum(actual_qty) FILTER (WHERE type = 0 AND s.location_id SIMILAR TO '(SC-|SV-|RB-).*'), 0.0)
   + coalesce(sum(actual_qty) FILTER (WHERE type = 0 AND ((s.location_id SIMILAR TO '(CP|OS|RCV|RESTOCKER|CART|SFS|REC|TRANS|INV|RIM).*') OR s.location_id SIMILAR TO '[1-9].*')), 0.0) total_qty,
  coalesce(sum(actual_qty) FILTER (WHERE type IN (-1, -80, -85)), 0.0) held_qty,
  coalesce(sum(actual_qty) FILTER (WHERE type > 0), 0.0) committed_qty
FROM s GROUP BY item_number HAVING count(*) FILTER (WHERE type = 0) > 0
