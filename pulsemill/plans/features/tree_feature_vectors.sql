WITH vocabulary AS (${category_index}), entries AS (
    SELECT impression_id, slot, filled AS entry FROM (${number_cells})
    UNION
    SELECT impression_id, 12 + place, coalesce(value_index, size, 0)
    FROM (${category_cells})
    LEFT JOIN vocabulary USING (column_name, value)
    LEFT JOIN (SELECT column_name, count(*) AS size FROM vocabulary GROUP BY ALL) USING (column_name)
)
SELECT impression_id, features
FROM impressions
JOIN (SELECT impression_id, list(entry ORDER BY slot) AS features FROM entries GROUP BY ALL) USING (impression_id)
