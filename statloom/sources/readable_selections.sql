SELECT selection_id, dataset_id,
    coalesce(json_extract_string(document, '$.lineObjectIds[*]'), []) AS line_ids,
    coalesce(json_extract_string(document, '$.columnObjectIds[*]'), []) AS column_ids,
    coalesce(json_extract_string(document, '$.selectedFilterIds[*]'), []) AS filters
FROM (SELECT *, TRY_CAST(json_text AS JSON) AS document FROM selections)
WHERE json_type(document) = 'OBJECT'
    AND list_has_all(['ARRAY', 'NULL'], json_type(document, ['lineObjectIds', 'columnObjectIds', 'selectedFilterIds']))
    AND list_has_all(['VARCHAR', 'NULL'], json_type(document, '$.lineObjectIds[*]')
        || json_type(document, '$.columnObjectIds[*]') || json_type(document, '$.selectedFilterIds[*]'))
