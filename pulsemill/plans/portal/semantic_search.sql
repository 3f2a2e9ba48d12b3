WITH pairs AS (
    SELECT search_id, doc_key, title, uri,
           (1 + list_cosine_similarity(query_vector::DOUBLE[], embedding::DOUBLE[])) / 2 AS certainty
    FROM search_requests JOIN catalog_docs ON len(query_vector) = len(embedding)
    WHERE list_count(query_vector) = len(query_vector) AND list_bool_or([x <> 0 FOR x IN query_vector])
      AND list_count(embedding) = len(embedding) AND list_bool_or([x <> 0 FOR x IN embedding])
      AND NOT list_bool_or([isnan(x) FOR x IN query_vector || embedding])
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY certainty DESC, doc_key)::INT AS rank,
       doc_key, title, uri, certainty
FROM pairs
WHERE certainty >= 0.7
QUALIFY rank <= 5
