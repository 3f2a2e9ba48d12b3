WITH leaders AS (
    SELECT object_id, count(*) AS likes
    FROM impressions
    WHERE list_contains(feedback, 'Liked')
    GROUP BY object_id
    ORDER BY likes DESC, object_id
    LIMIT 3
), hourly AS (
    SELECT object_id, likes, hour(epoch_ms(audit_timestamp))::INT AS hour, count(*) AS n_rows
    FROM impressions JOIN leaders USING (object_id)
    GROUP BY ALL
)
SELECT object_id, likes, list(hour ORDER BY hour) AS hours, list(n_rows ORDER BY hour) AS counts
FROM hourly
GROUP BY ALL
