SELECT impression_id, user_id, object_id, object_type, user_country, audit_timestamp
FROM impressions
WHERE list_contains(feedback, 'Liked')
  AND user_gender = 1
  AND object_type IN ('Photo', 'Video')
  AND user_country IS NOT NULL
