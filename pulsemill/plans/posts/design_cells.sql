-- One row per post and slot of the design matrix, with the post's target.
WITH filled AS (
    SELECT post_id, column_name, place, kind,
           coalesce(x, CASE kind WHEN 'categorical' THEN 0 WHEN 'binary' THEN 0.5 ELSE middle END, 0) AS x
    FROM (SELECT *, median(x) OVER (PARTITION BY place) AS middle FROM (${measure_cells}))
), clipped AS (
    SELECT post_id, column_name, place, least(greatest(x, q25 - 3 * (q75 - q25)), q75 + 3 * (q75 - q25)) AS x
    FROM filled
    JOIN (SELECT place, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75 FROM filled GROUP BY ALL)
        USING (place)
    WHERE kind = 'quantitative'
), scaled AS (
    SELECT post_id, column_name, place, coalesce((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0), 0) AS x
    FROM clipped
    WINDOW w AS (PARTITION BY place)
), entries AS (
    SELECT post_id, column_name AS feature, place, 0 AS level, x FROM scaled WHERE column_name <> 'comments_next'
    UNION ALL
    SELECT post_id, column_name, place, 0, x FROM filled WHERE kind = 'binary'
    UNION ALL
    SELECT post_id, column_name || '=' || regexp_replace(level::TEXT, '\.0$', ''), 100 + place, level, (x = level)::INT
    FROM filled JOIN (SELECT DISTINCT place, x AS level FROM filled WHERE kind = 'categorical') USING (place)
)
SELECT post_id, (dense_rank() OVER (ORDER BY place, level) - 1)::INT AS slot, feature, x, target
FROM entries JOIN (SELECT post_id, x AS target FROM scaled WHERE column_name = 'comments_next') USING (post_id)
