WITH vectors AS (
    SELECT impression_id, list(scaled ORDER BY slot) AS x FROM (SELECT DISTINCT * FROM (${number_cells})) GROUP BY ALL
)
SELECT impression_id, x[1] AS user_age, x[2] AS num_companions, x[3] AS uo_create_like, x[4] AS age_ms,
       x[5] AS ctr_gender, x[6] AS ctr_high, x[7] AS ctr_negative, x[8] AS daily_recency, x[9] AS feed_stats,
       x[10] AS friend_comment_feeds, x[11] AS friend_commenters, x[12] AS friend_likes
FROM impressions JOIN vectors USING (impression_id)
