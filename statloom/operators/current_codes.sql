SELECT dataset_id, concept, code, parent_code, label
FROM {code_entries}
QUALIFY row_number() OVER (PARTITION BY dataset_id, concept, code ORDER BY fetched_at DESC, list_id, code_pos) = 1
