WITH points AS (SELECT * FROM {current_points}),
days AS (
    SELECT source_id, CAST(unnest(generate_series(min(date_from), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM points
    GROUP BY source_id
)
SELECT d.source_id, calendar_date, value, CAST(calendar_date - date_from AS INTEGER) AS age_days
FROM days d
ASOF JOIN points p ON p.source_id = d.source_id AND d.calendar_date >= p.date_from
