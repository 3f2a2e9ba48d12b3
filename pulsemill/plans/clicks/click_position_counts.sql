SELECT link_pos, count(record_id) AS n_searches
FROM search_log FULL JOIN (SELECT unnest(range(6))::INT AS link_pos) USING (link_pos)
GROUP BY link_pos
