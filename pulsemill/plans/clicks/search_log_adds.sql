SELECT * FROM search_log
UNION ALL
SELECT record_id, query_text, results, link_pos
FROM search_log_calls
WHERE verb = 'POST'
  AND call_id IN (SELECT call_id FROM (${search_call_validation}) WHERE is_valid)
  AND record_id NOT IN (SELECT record_id FROM search_log)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY called_at, call_id) = 1
