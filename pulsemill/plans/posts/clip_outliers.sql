WITH fenced AS (
    SELECT *, quantile_cont(x, 0.25) OVER w AS q25, quantile_cont(x, 0.75) OVER w AS q75
    FROM (${measure_cells})
    WINDOW w AS (PARTITION BY place)
), clipped AS (
    SELECT post_id, column_name,
           CASE WHEN x IS NOT NULL THEN least(greatest(x, q25 - 3 * (q75 - q25)), q75 + 3 * (q75 - q25)) END AS x
    FROM fenced
)
SELECT * FROM clipped PIVOT (any_value(x) FOR column_name IN (
    page_likes, page_checkins, page_returns, comm_base, comm24, comm48, comm24_1, diff2448, post_length, shares,
    comments_next
))
