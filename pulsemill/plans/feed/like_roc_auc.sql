-- The rank-sum form of the area, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT score_column, coalesce(list_contains(feedback, 'Liked'), false) AS liked,
           rank() OVER (PARTITION BY score_column ORDER BY score)
               + (count(*) OVER (PARTITION BY score_column, score) - 1) / 2 AS mean_rank
    FROM impressions UNPIVOT (score FOR score_column IN (ctr_gender, ctr_high))
    WHERE NOT isnan(score)
)
SELECT score_column, count(*) FILTER (liked) AS positives, count(*) FILTER (NOT liked) AS negatives,
       (sum(mean_rank) FILTER (liked) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY score_column
