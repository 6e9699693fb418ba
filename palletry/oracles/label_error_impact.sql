err AS (SELECT error_text, order_number, min(logged_at) first_at, max(logged_at) last_at FROM lg WHERE error_text IS NOT NULL GROUP BY 1, 2),
hit AS (SELECT err.*, status, (SELECT min(logged_at) FROM lg WHERE lg.order_number = err.order_number AND error_text IS NULL
   AND logged_at >= last_at) solved_at FROM err LEFT JOIN o USING (order_number)),
judged AS (SELECT *, CASE WHEN solved_at IS NOT NULL THEN 'solved'
   WHEN status IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING') THEN 'closed' ELSE 'blocked' END outcome FROM hit)
SELECT error_text, count(*) orders, count(*) FILTER (WHERE outcome = 'solved') solved, count(*) FILTER (WHERE outcome = 'closed') closed,
  count(*) FILTER (WHERE outcome = 'blocked') blocked, avg(epoch_us(solved_at - first_at) / 60000000.0) minutes_to_success,
  min(first_at) FILTER (WHERE outcome = 'blocked') oldest_blocked_at
FROM judged GROUP BY 1
