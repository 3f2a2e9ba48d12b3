SELECT column_name, count(DISTINCT x) AS n_distinct, count(*) - count(x) AS n_missing, n_missing > 0 AS has_gaps
FROM (${measure_cells})
GROUP BY column_name
