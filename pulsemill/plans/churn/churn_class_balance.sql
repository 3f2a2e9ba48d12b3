SELECT count(*) FILTER (is_churn = 1) AS churn_rows, count(*) FILTER (is_churn = 0) AS retained_rows,
       retained_rows / nullif(churn_rows, 0) AS ratio
FROM impressions JOIN (${churn_labels}) USING (user_id)
