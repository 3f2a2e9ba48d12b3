SELECT user_id, max(audit_timestamp) AS last_ms,
       (max(max(audit_timestamp)) OVER () - last_ms) / 86400000 AS days_absent,
       (days_absent > 14)::DOUBLE AS is_churn
FROM impressions
GROUP BY user_id
