-- The slot of every known value in a linear model's vector.
SELECT place, column_name, value, 11 + row_number() OVER (ORDER BY place, count(*) DESC, value) AS slot
FROM (${category_cells})
WHERE value IS NOT NULL
GROUP BY place, column_name, value
