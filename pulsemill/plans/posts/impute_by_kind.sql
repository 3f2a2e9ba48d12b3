WITH filled AS (
    SELECT post_id, column_name,
           coalesce(x, CASE kind WHEN 'categorical' THEN 0 WHEN 'binary' THEN 0.5 ELSE middle END, 0) AS x
    FROM (SELECT *, median(x) OVER (PARTITION BY place) AS middle FROM (${measure_cells}))
)
SELECT * FROM filled PIVOT (any_value(x) FOR column_name IN (
    page_likes, page_checkins, page_returns, category, comm_base, comm24, comm48, comm24_1, diff2448, base_time,
    post_length, shares, hrs, sun_pub, mon_pub, tue_pub, wed_pub, thu_pub, fri_pub, sat_pub,
    sun_base, mon_base, tue_base, wed_base, thu_base, fri_base, sat_base, comments_next
))
