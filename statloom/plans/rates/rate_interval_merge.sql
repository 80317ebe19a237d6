WITH everything AS (
    SELECT *, lead(date_from) OVER (PARTITION BY source_id ORDER BY date_from) AS date_to FROM {current_points}
), early_rows AS (
    SELECT * FROM rate_rows WHERE landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), first_load AS (
    WITH rate_rows AS (SELECT * FROM early_rows)
    SELECT *, lead(date_from) OVER (PARTITION BY source_id ORDER BY date_from) AS date_to FROM {current_points}
)
SELECT source_id, date_from, e.date_to, e.value,
    CASE
        WHEN f.value IS NULL THEN 'inserted'
        WHEN f.value <> e.value THEN 'revalued'
        WHEN f.date_to IS DISTINCT FROM e.date_to THEN 'reclosed'
        ELSE 'unchanged'
    END AS change
FROM everything e
LEFT JOIN first_load f USING (source_id, date_from)
