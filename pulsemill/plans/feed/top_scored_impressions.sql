SELECT row_number() OVER (ORDER BY ctr_high DESC, impression_id)::INT AS rank,
       impression_id, user_id, object_id, ctr_high AS probability
FROM impressions
WHERE ctr_high > 0.5 AND NOT isnan(ctr_high)
QUALIFY rank <= 40
