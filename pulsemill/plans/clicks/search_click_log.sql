WITH shown AS (
    SELECT search_id, link_pos, title, uri
    FROM search_events
    WHERE event_kind = 'shown' AND link_pos BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY search_id, link_pos ORDER BY event_at, event_id) = 1
), listed AS (
    SELECT search_id, list({title: title, uri: uri} ORDER BY link_pos) AS results FROM shown GROUP BY search_id
), tapped AS (
    SELECT search_id, first(link_pos ORDER BY event_at, event_id) AS link_pos
    FROM search_events SEMI JOIN shown USING (search_id, link_pos)
    WHERE event_kind = 'tap'
    GROUP BY search_id
)
SELECT search_id, query_text, coalesce(results, []) AS results, coalesce(link_pos, 0) AS link_pos
FROM search_requests LEFT JOIN listed USING (search_id) LEFT JOIN tapped USING (search_id)
