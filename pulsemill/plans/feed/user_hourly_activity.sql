SELECT user_id, hour(epoch_ms(audit_timestamp))::INT AS hour, count(*) AS n_rows
FROM impressions
WHERE user_id IN (SELECT user_id FROM (${most_active_users}) WHERE rank <= 3)
GROUP BY ALL
