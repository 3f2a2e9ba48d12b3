-- One row per post and measure, with the measure's place in the table and its kind; NaN is null.
SELECT post_id, column_name, if(isnan(cell), NULL, cell + 0) AS x,
       list_position([
           'page_likes', 'page_checkins', 'page_returns', 'category', 'comm_base', 'comm24', 'comm48', 'comm24_1',
           'diff2448', 'base_time', 'post_length', 'shares', 'hrs', 'sun_pub', 'mon_pub', 'tue_pub', 'wed_pub',
           'thu_pub', 'fri_pub', 'sat_pub', 'sun_base', 'mon_base', 'tue_base', 'wed_base', 'thu_base', 'fri_base',
           'sat_base', 'comments_next'
       ], column_name) AS place,
       CASE WHEN column_name IN ('category', 'base_time', 'hrs') THEN 'categorical'
            WHEN column_name SIMILAR TO '..._(pub|base)' THEN 'binary'
            ELSE 'quantitative' END AS kind
FROM post_stats UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (post_id))))
