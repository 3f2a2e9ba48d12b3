-- One row per impression and quantitative feature, filled with its mean and also scaled.
WITH cells AS (
    SELECT impression_id, unnest(range(12)) AS slot,
           unnest([
               'user_age', 'num_companions', 'uo_create_like', 'age_ms', 'ctr_gender', 'ctr_high', 'ctr_negative',
               'daily_recency', 'feed_stats', 'friend_comment_feeds', 'friend_commenters', 'friend_likes'
           ]) AS column_name,
           unnest([
               user_age, num_companions, uo_create_like, age_ms, ctr_gender, ctr_high, ctr_negative,
               daily_recency, feed_stats, friend_comment_feeds, friend_commenters, friend_likes
           ]) AS cell
    FROM impressions
), with_means AS (
    SELECT *, coalesce(x, avg(x) OVER (PARTITION BY slot), 0) AS filled
    FROM (SELECT *, if(isnan(cell), NULL, cell) AS x FROM cells)
)
SELECT impression_id, slot, column_name, filled,
       coalesce(filled / nullif(stddev_samp(filled) OVER (PARTITION BY slot), 0), 0) AS scaled
FROM with_means
