SELECT list_id, delivery_id, dataset_id, fetched_at, concept, code_pos, entry.code AS code,
    entry.parent_code AS parent_code, {trim(entry.descriptions[1])} AS label
FROM (SELECT *, generate_subscripts(codes, 1) AS code_pos, unnest(codes) AS entry FROM (SELECT DISTINCT * FROM code_lists))
WHERE concept IS NOT NULL AND entry.code IS NOT NULL
