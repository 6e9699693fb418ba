u AS (SELECT item_number, sum(qty) units FROM l WHERE qty IS NOT NULL GROUP BY 1),
tot AS (SELECT sum(units) total FROM u)
SELECT item_number, units units_estimate, units / total share_estimate, total total_units FROM u, tot WHERE units / total >= 0.01
