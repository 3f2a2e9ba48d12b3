SELECT user_id,
       count(*) FILTER (object_type = 'Photo') AS photo,
       count(*) FILTER (object_type = 'Post') AS post,
       count(*) FILTER (object_type = 'Video') AS video,
       count(*) FILTER (object_type IS NULL OR object_type NOT IN ('Photo', 'Post', 'Video')) AS other
FROM impressions
GROUP BY user_id
