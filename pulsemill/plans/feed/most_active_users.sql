SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank, user_id, count(*) AS n_rows
FROM impressions
GROUP BY user_id
QUALIFY rank <= 100
