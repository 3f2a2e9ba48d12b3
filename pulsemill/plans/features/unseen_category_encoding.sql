WITH vocabulary AS (
    SELECT client_type, row_number() OVER (ORDER BY count(*) DESC, client_type) - 1 AS value_index
    FROM impressions
    WHERE epoch_ms(audit_timestamp) < TIMESTAMP '2024-03-01' AND client_type IS NOT NULL
    GROUP BY client_type
), indexed AS (
    SELECT impression_id, value_index, (SELECT count(*) FROM vocabulary) AS size
    FROM impressions LEFT JOIN vocabulary USING (client_type)
)
SELECT impression_id, value_index IS NOT NULL AS is_known, coalesce(value_index, size)::INT AS client_index,
       [(slot IS NOT DISTINCT FROM value_index)::DOUBLE FOR slot IN range(size)] AS client_slots
FROM indexed
