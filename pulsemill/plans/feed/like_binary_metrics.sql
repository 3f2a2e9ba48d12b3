WITH scored AS (
    SELECT coalesce(list_contains(feedback, 'Liked'), false) AS liked, ctr_high > 0.5 AS predicted
    FROM impressions
    WHERE NOT isnan(ctr_high)
)
SELECT count(*) FILTER (predicted AND liked) AS tp, count(*) FILTER (predicted AND NOT liked) AS fp,
       count(*) FILTER (NOT predicted AND NOT liked) AS tn, count(*) FILTER (NOT predicted AND liked) AS fn,
       (tp + tn) / nullif(count(*), 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(tp + fn, 0) AS recall,
       (SELECT auc FROM (${like_roc_auc}) WHERE score_column = 'ctr_high') AS auc
FROM scored
