WITH one_hot AS (${one_hot_slots}), entries AS (
    SELECT impression_id, slot, scaled AS entry FROM (${number_cells}) WHERE scaled <> 0
    UNION
    SELECT impression_id, slot, 1 FROM (${category_cells}) JOIN one_hot USING (column_name, value)
), vectors AS (
    SELECT impression_id, list(slot::INT ORDER BY slot) AS slots, list(entry ORDER BY slot) AS slot_values
    FROM entries
    GROUP BY ALL
)
SELECT impression_id, (SELECT 12 + count(*) FROM one_hot)::INT AS width,
       coalesce(slots, []) AS slots, coalesce(slot_values, []) AS slot_values
FROM impressions LEFT JOIN vectors USING (impression_id)
