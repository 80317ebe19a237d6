WITH entries AS (
    SELECT *
    FROM (
        SELECT dataset_id, delivery_id, CAST(generate_subscripts(series_key, 1) AS INTEGER) AS key_pos,
            unnest(series_key).concept AS used
        FROM (SELECT DISTINCT * FROM sdmx_series)
    )
    WHERE used IS NOT NULL
), usual AS (
    SELECT dataset_id, key_pos, used AS concept
    FROM entries
    GROUP BY dataset_id, key_pos, used
    QUALIFY row_number() OVER (PARTITION BY dataset_id, key_pos ORDER BY count(*) DESC, used) = 1
)
SELECT dataset_id, key_pos, concept, count(DISTINCT used) AS concepts, count(*) AS entries,
    count(*) FILTER (used <> concept) AS stray_entries,
    count(DISTINCT delivery_id) FILTER (used <> concept) AS stray_deliveries
FROM entries
JOIN usual USING (dataset_id, key_pos)
GROUP BY dataset_id, key_pos, concept
