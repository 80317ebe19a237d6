WITH marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY source_id ORDER BY date_from) AS starts_run
    FROM {current_points}
), runs AS (
    SELECT source_id, min(date_from) AS date_from, min(value) AS value, count(*) AS points
    FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY source_id ORDER BY date_from) AS run FROM marked)
    GROUP BY source_id, run
)
SELECT source_id, date_from, lead(date_from, 1, DATE '2025-01-01') OVER series AS date_to, value,
    lag(value) OVER series AS previous_value, points
FROM runs
WINDOW series AS (PARTITION BY source_id ORDER BY date_from)
