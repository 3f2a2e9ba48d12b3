WITH cells AS (
    SELECT column_name, CASE WHEN NOT isnan(cell) THEN cell END AS x
    FROM impressions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        user_age, num_companions, uo_create_like, age_ms, ctr_gender, ctr_high, ctr_negative, daily_recency,
        feed_stats, friend_comment_feeds, friend_commenters, friend_likes
    ))
)
SELECT column_name, count(x) AS n_values,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
FROM cells
GROUP BY column_name
