WITH marked AS (
    SELECT *, html IS DISTINCT FROM lag(html) OVER (PARTITION BY source_id ORDER BY fetched_at, fetch_id) AS changed
    FROM fetched_pages
    WHERE html <> ''
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY source_id ORDER BY fetched_at, fetch_id) AS version
    FROM marked
)
SELECT source_id, CAST(version AS INTEGER) AS version_no, fetch_id, fetched_at,
    count(*) OVER (PARTITION BY source_id, version) AS fetches
FROM numbered
QUALIFY changed
