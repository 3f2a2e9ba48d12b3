SELECT unnest(['tree', 'linear']) AS family, slot::INT AS slot, column_name, 'numeric' AS kind, NULL::TEXT AS value
FROM (SELECT DISTINCT slot, column_name FROM (${number_cells}))
UNION
SELECT 'tree', (12 + place)::INT, column_name, 'nominal', NULL FROM (${category_cells})
UNION
SELECT 'linear', slot::INT, column_name, 'binary', value FROM (${one_hot_slots})
