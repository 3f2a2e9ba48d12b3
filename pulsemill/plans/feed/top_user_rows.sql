SELECT impression_id, user_id, object_type, user_gender, owner_id
FROM impressions
WHERE user_id IN (SELECT user_id FROM (${most_active_users}))
