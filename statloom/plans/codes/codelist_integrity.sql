WITH pool AS (SELECT * FROM {code_entries})
SELECT e.delivery_id, e.concept, e.code, count(*) AS entries, count(DISTINCT label) AS labels,
    bool_or(coalesce(label, '') = '') AS unlabelled,
    bool_or(parent_code IS NOT NULL AND p.code IS NULL) AS orphan,
    bool_or(parent_code IS NOT DISTINCT FROM e.code) AS own_parent
FROM pool e
LEFT JOIN (SELECT DISTINCT delivery_id, concept, code FROM pool) p
    ON p.delivery_id = e.delivery_id AND p.concept = e.concept AND p.code = e.parent_code
GROUP BY e.delivery_id, e.concept, e.code
HAVING entries > 1 OR unlabelled OR orphan OR own_parent
