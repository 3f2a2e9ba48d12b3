SELECT feature, corr(x, target) AS correlation, regr_slope(target, x) AS slope, regr_intercept(target, x) AS intercept,
       sqrt(var_pop(target) * (1 - regr_r2(target, x))) AS rmse
FROM (${design_cells})
GROUP BY slot, feature
HAVING min(x) < max(x) AND min(target) < max(target)
ORDER BY abs(correlation) DESC, slot
LIMIT 1
