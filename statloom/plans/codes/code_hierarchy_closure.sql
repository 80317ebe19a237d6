WITH RECURSIVE codes AS (SELECT * FROM {current_codes}),
walks AS (
    SELECT dataset_id, concept, code, code AS ancestor_code, parent_code, [code] AS visited FROM codes
    UNION ALL
    SELECT w.dataset_id, w.concept, w.code, c.code, c.parent_code, list_append(w.visited, c.code)
    FROM walks w
    JOIN codes c ON c.dataset_id = w.dataset_id AND c.concept = w.concept AND c.code = w.parent_code
    WHERE NOT list_contains(w.visited, c.code)
)
SELECT dataset_id, concept, code, ancestor_code, CAST(len(visited) - 1 AS INTEGER) AS depth,
    bool_or(coalesce(list_contains(visited, parent_code), false)) OVER (PARTITION BY dataset_id, concept, code)
        AS meets_cycle
FROM walks
