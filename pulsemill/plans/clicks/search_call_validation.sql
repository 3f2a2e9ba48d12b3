WITH checked AS (
    SELECT DISTINCT call_id, verb,
           CASE WHEN verb = 'POST' AND query_text IS NULL THEN 'no_query'
                WHEN verb = 'POST' AND results IS NULL THEN 'no_results'
                WHEN list_bool_or([item.title IS NULL FOR item IN results]) THEN 'no_title'
                WHEN list_bool_or([
                    coalesce(item.uri, '') NOT SIMILAR TO '(?i)https?://[^/?#\s\pZ][^\s\pZ]*' FOR item IN results
                ]) THEN 'bad_uri'
                WHEN verb = 'POST' AND coalesce(link_pos, -1) NOT BETWEEN 0 AND 5 THEN 'bad_position' END AS reason
    FROM search_log_calls
    WHERE verb IN ('POST', 'PUT')
)
SELECT call_id, verb, reason IS NULL AS is_valid, reason FROM checked
