SELECT object_type, list(object_id ORDER BY rank) AS object_ids, list(likes ORDER BY rank) AS likes
FROM (${top_liked_objects})
GROUP BY object_type
