WITH sent AS (
    SELECT record_id,
           last(query_text ORDER BY called_at, call_id) FILTER (query_text IS NOT NULL) AS new_text,
           last(results ORDER BY called_at, call_id) FILTER (results IS NOT NULL) AS new_results,
           last(link_pos ORDER BY called_at, call_id) FILTER (link_pos IS NOT NULL) AS new_position
    FROM search_log_calls
    WHERE verb = 'PUT' AND call_id IN (SELECT call_id FROM (${search_call_validation}) WHERE is_valid)
    GROUP BY record_id
)
SELECT record_id, coalesce(new_text, query_text) AS query_text, coalesce(new_results, results) AS results,
       coalesce(new_position, link_pos) AS link_pos
FROM search_log LEFT JOIN sent USING (record_id)
