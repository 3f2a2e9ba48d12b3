SELECT user_country, list(user_gender ORDER BY user_gender) AS genders, list(n_rows ORDER BY user_gender) AS counts
FROM (SELECT user_country, user_gender, count(*) AS n_rows FROM impressions WHERE user_gender IS NOT NULL GROUP BY ALL)
GROUP BY user_country
