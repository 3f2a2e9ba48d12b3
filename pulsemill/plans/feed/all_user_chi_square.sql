WITH pairs AS (
    SELECT user_id, unnest(['object_type', 'owner_id']) AS feature, unnest([object_type, owner_id::TEXT]) AS value
    FROM impressions
)
SELECT * FROM (${chi_square_of_pairs})
