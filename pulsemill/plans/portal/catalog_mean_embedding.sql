SELECT slot::INT AS slot, count(x) FILTER (NOT isnan(x)) AS n_values, avg(x::DOUBLE) FILTER (NOT isnan(x)) AS mean
FROM (SELECT unnest(range(len(embedding))) AS slot, unnest(embedding) AS x FROM catalog_docs)
GROUP BY slot
