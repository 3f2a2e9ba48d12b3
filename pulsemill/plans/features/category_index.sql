SELECT column_name, value, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INT AS value_index
FROM (${category_cells})
WHERE value IS NOT NULL
GROUP BY column_name, value
