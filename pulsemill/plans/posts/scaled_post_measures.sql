WITH scaled AS (
    SELECT post_id, column_name, (x - min(x) OVER w) / coalesce(nullif(max(x) OVER w - min(x) OVER w, 0), 1) AS x
    FROM (${clip_outliers}) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (post_id))))
    WINDOW w AS (PARTITION BY column_name)
)
SELECT * FROM scaled PIVOT (any_value(x) FOR column_name IN (
    page_likes, page_checkins, page_returns, comm_base, comm24, comm48, comm24_1, diff2448, post_length, shares,
    comments_next
))
