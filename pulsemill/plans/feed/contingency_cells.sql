WITH typed AS (
    SELECT user_id, object_type FROM impressions WHERE object_type IS NOT NULL
), grid AS (
    SELECT user_id, unnest((SELECT list(DISTINCT object_type) FROM typed)) AS object_type
    FROM (SELECT DISTINCT user_id FROM typed)
), cells AS (
    SELECT user_id, object_type, coalesce(n_rows, 0) AS observed
    FROM grid LEFT JOIN (SELECT *, count(*) AS n_rows FROM typed GROUP BY ALL) USING (user_id, object_type)
)
SELECT user_id, object_type, observed,
       (sum(observed) OVER (PARTITION BY user_id))::BIGINT AS user_total,
       (sum(observed) OVER (PARTITION BY object_type))::BIGINT AS type_total,
       (sum(observed) OVER ())::BIGINT AS grand_total,
       user_total * type_total / grand_total AS expected,
       (observed - expected) ** 2 / expected AS chi_term
FROM cells
