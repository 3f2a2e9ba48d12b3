-- Reads pairs(feature, user_id, value). Empty cells add what the occupied ones leave of the expected total.
WITH cells AS (
    SELECT feature, user_id, value, count(*) AS observed,
           sum(count(*)) OVER (PARTITION BY feature, user_id) * sum(count(*)) OVER (PARTITION BY feature, value)
               / sum(count(*)) OVER (PARTITION BY feature) AS expected
    FROM pairs
    WHERE value IS NOT NULL
    GROUP BY feature, user_id, value
)
SELECT feature, sum(observed)::BIGINT AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT value) AS n_values,
       sum((observed - expected) ** 2 / expected) + sum(observed) - sum(expected) AS statistic,
       (n_users - 1) * (n_values - 1) AS dof
FROM cells
GROUP BY feature
