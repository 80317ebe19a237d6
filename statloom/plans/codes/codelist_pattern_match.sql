SELECT delivery_id, concept, list_id, list_concept, concept = list_concept AS is_exact
FROM (SELECT DISTINCT delivery_id, unnest(series_key).concept AS concept FROM sdmx_series)
JOIN (SELECT DISTINCT delivery_id, list_id, concept AS list_concept FROM code_lists) USING (delivery_id)
WHERE list_concept LIKE concept
