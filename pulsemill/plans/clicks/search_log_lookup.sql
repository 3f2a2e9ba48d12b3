SELECT * FROM search_log WHERE record_id IN (SELECT record_id FROM search_log_calls WHERE verb = 'GET')
