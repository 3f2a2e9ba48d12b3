SELECT object_type,
       row_number() OVER (PARTITION BY object_type ORDER BY count(*) DESC, object_id)::INT AS rank,
       object_id, count(*) AS likes
FROM impressions
WHERE list_contains(feedback, 'Liked')
GROUP BY object_type, object_id
QUALIFY rank <= 5
