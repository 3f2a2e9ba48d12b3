-- One row per impression and categorical feature, with the feature's place among them from 0.
SELECT impression_id, unnest(range(18)) AS place,
       unnest([
           'object_type', 'client_type', 'resource_type', 'membership_status', 'user_gender', 'user_status',
           'user_country', 'owner_type', 'platform', 'uo_profile_view', 'uo_send_message', 'uo_internal_like',
           'uo_status_comment', 'uo_forum_message', 'uo_photo_comment', 'uo_comment_like', 'uo_movie_comment',
           'uo_album_comment'
       ]) AS column_name,
       unnest([
           object_type, client_type, resource_type::TEXT, membership_status, user_gender::TEXT, user_status,
           user_country::TEXT, owner_type, platform, uo_profile_view::TEXT, uo_send_message::TEXT,
           uo_internal_like::TEXT, uo_status_comment::TEXT, uo_forum_message::TEXT, uo_photo_comment::TEXT,
           uo_comment_like::TEXT, uo_movie_comment::TEXT, uo_album_comment::TEXT
       ]) AS value
FROM impressions
