-- Quotients are taken in whole ten-thousandths, so that a half is recognised exactly.
WITH quotients AS (
    SELECT count(*) AS searches_count,
           unnest(['ctr_1', 'ctr_2', 'ctr_3', 'ctr_4', 'ctr_5', 'ahc']) AS name,
           10000 * unnest([
               count(*) FILTER (link_pos = 1), count(*) FILTER (link_pos BETWEEN 1 AND 2),
               count(*) FILTER (link_pos BETWEEN 1 AND 3), count(*) FILTER (link_pos BETWEEN 1 AND 4),
               count(*) FILTER (link_pos BETWEEN 1 AND 5), sum(link_pos)
           ]) AS above,
           unnest(repeat([count(*)], 5) || [count(*) FILTER (link_pos <> 0)]) AS below
    FROM search_log
), decimals AS (
    SELECT searches_count, name,
           coalesce(sign(above) * (whole + (2 * (abs(above) - whole * below) + whole % 2 > below)::INT) / 10000, 0) AS x
    FROM (SELECT *, abs(above) // nullif(below, 0) AS whole FROM quotients)
)
SELECT * FROM decimals PIVOT (any_value(x) FOR name IN (ctr_1, ctr_2, ctr_3, ctr_4, ctr_5, ahc))
