SELECT post_id, list(x ORDER BY slot) AS features, target FROM (${design_cells}) GROUP BY ALL
