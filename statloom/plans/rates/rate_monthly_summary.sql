SELECT source_id, CAST(date_trunc('month', calendar_date) AS DATE) AS month_start,
    CAST(count(*) AS INTEGER) AS covered_days, avg(value) AS mean_value, min(value) AS min_value,
    max(value) AS max_value, arg_max(value, calendar_date) AS close_value, count(*) FILTER (age_days = 0) AS points
FROM {rate_daily_fill}
GROUP BY 1, 2
