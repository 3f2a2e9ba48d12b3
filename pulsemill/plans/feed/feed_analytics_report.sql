WITH pairs AS (
    SELECT user_id,
           unnest(['object_type', 'user_gender', 'user_id', 'owner_id', 'constant']) AS feature,
           unnest([object_type, user_gender::TEXT, user_id::TEXT, owner_id::TEXT, '1']) AS value
    FROM (${top_user_rows})
)
SELECT 'top_liked' AS section, object_type AS subject, object_id::TEXT AS item, likes::DOUBLE AS value
FROM (${top_liked_objects})
UNION ALL
SELECT 'object_hours', object_id::TEXT, unnest(hours)::TEXT, unnest(counts) FROM (${object_hourly_popularity})
UNION ALL
SELECT 'user_hours', user_id::TEXT, hour::TEXT, n_rows FROM (${user_hourly_activity})
UNION ALL
SELECT 'gender', user_gender::TEXT, 'rows', count(*) FROM impressions GROUP BY user_gender
UNION ALL
SELECT 'country_gender', user_country::TEXT, unnest(genders)::TEXT, unnest(counts) FROM (${country_gender_breakdown})
UNION ALL
SELECT 'chi_square', feature, 'statistic', statistic FROM (${chi_square_of_pairs})
