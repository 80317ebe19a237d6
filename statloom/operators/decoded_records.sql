WITH labels AS (
    SELECT delivery_id, concept, code, label
    FROM {code_entries}
    QUALIFY row_number() OVER (PARTITION BY delivery_id, concept, code ORDER BY list_id, code_pos) = 1
)
SELECT s.record_id, s.delivery_id, r.label AS region, t.label AS type_indicator, g.label AS goods,
    r.code IS NOT NULL AS region_known, t.code IS NOT NULL AS type_known
FROM (SELECT DISTINCT record_id, delivery_id, series_key AS k FROM sdmx_series) s
LEFT JOIN labels r ON r.delivery_id = s.delivery_id AND r.concept = k[1].concept AND r.code = k[1].code
LEFT JOIN labels t ON t.delivery_id = s.delivery_id AND t.concept = k[2].concept AND t.code = k[2].code
LEFT JOIN labels g ON g.delivery_id = s.delivery_id AND g.concept = k[3].concept AND g.code = k[3].code
