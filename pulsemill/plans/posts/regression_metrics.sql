SELECT n_rows, mse / 2 AS half_mse, sqrt(mse) AS rmse,
       1 - mse / nullif(label_variance, 0) AS r2, 1 - mse / nullif(forecast_variance, 0) AS r2_pred_var
FROM (
    SELECT count(*) AS n_rows, avg((comm24 - comments_next) ** 2) AS mse,
           var_pop(comments_next) AS label_variance, var_samp(comm24) AS forecast_variance
    FROM post_stats
    WHERE NOT isnan(comm24) AND NOT isnan(comments_next)
)
