WITH cells AS (
    SELECT column_name, x FROM (${measure_cells}) WHERE kind = 'quantitative' AND x IS NOT NULL
), axes AS (
    SELECT column_name, min(x) AS low, (max(x) - min(x)) / 150 AS width FROM cells GROUP BY ALL
), counts AS (
    SELECT column_name, coalesce(floor((x - low) / nullif(width, 0)), 0) AS bin, count(*) AS n_rows
    FROM cells JOIN axes USING (column_name)
    GROUP BY ALL
)
SELECT column_name, bin::INT AS bin, low + bin * width AS left_edge, coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(151)) AS bin FROM axes) LEFT JOIN counts USING (column_name, bin)
