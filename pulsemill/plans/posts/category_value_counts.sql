SELECT column_name, x AS value, count(*) AS n_rows
FROM (${measure_cells})
WHERE kind = 'categorical' AND x IS NOT NULL
GROUP BY ALL
