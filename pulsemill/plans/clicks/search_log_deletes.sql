SELECT * FROM search_log WHERE record_id NOT IN (SELECT record_id FROM search_log_calls WHERE verb = 'DELETE')
