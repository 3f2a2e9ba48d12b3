SELECT slot, feature,
       CASE WHEN min(x) < max(x) AND min(target) < max(target) THEN corr(x, target) END AS correlation,
       coalesce(abs(correlation) > 0.7, false) AS is_strong
FROM (${design_cells})
GROUP BY slot, feature
