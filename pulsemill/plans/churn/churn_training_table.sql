SELECT impression_id, object_type, client_type, resource_type, membership_status, user_gender, user_status,
       user_country, owner_type, platform, uo_profile_view, uo_send_message, uo_internal_like, uo_status_comment,
       uo_forum_message, uo_photo_comment, uo_comment_like, uo_movie_comment, uo_album_comment,
       if(isnan(user_age), NULL, user_age) AS user_age,
       if(isnan(num_companions), NULL, num_companions) AS num_companions,
       if(isnan(uo_create_like), NULL, uo_create_like) AS uo_create_like,
       if(isnan(age_ms), NULL, age_ms) AS age_ms,
       if(isnan(ctr_gender), NULL, ctr_gender) AS ctr_gender,
       if(isnan(ctr_high), NULL, ctr_high) AS ctr_high,
       if(isnan(ctr_negative), NULL, ctr_negative) AS ctr_negative,
       if(isnan(daily_recency), NULL, daily_recency) AS daily_recency,
       if(isnan(feed_stats), NULL, feed_stats) AS feed_stats,
       if(isnan(friend_comment_feeds), NULL, friend_comment_feeds) AS friend_comment_feeds,
       if(isnan(friend_commenters), NULL, friend_commenters) AS friend_commenters,
       if(isnan(friend_likes), NULL, friend_likes) AS friend_likes,
       is_churn
FROM impressions JOIN (${churn_labels}) USING (user_id)
