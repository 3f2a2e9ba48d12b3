SELECT row_number() OVER (ORDER BY object_type NULLS FIRST, count(*) DESC, object_id) AS position,
       object_type, object_id, count(*) AS likes
FROM impressions
WHERE list_contains(feedback, 'Liked')
GROUP BY object_type, object_id
