WITH members AS (
    SELECT dim_role, code, min(member_key) AS member_key FROM dimension_members GROUP BY ALL
), missing AS (
    SELECT *, unnest(generate_series(date_from, date_to, INTERVAL 1 MONTH)) AS month_start FROM {series_gaps}
), looked_up AS (
    SELECT dataset_id, CAST(year(month_start) AS INTEGER) AS year_no,
           [r.member_key, t.member_key, m.member_key, y.member_key] AS filters, list_count(filters) = 4 AS requestable
    FROM missing
    LEFT JOIN members r ON r.dim_role = 'region' AND r.code = region_code
    LEFT JOIN members t ON t.dim_role = 'type' AND t.code = type_code
    LEFT JOIN members m ON m.dim_role = 'month' AND {month_no(m.code)} = month(month_start)
    LEFT JOIN members y ON y.dim_role = 'year' AND {year(y.code)} = year(month_start)
)
SELECT dataset_id, year_no, count(*) FILTER (requestable) AS missing_months,
       count(*) FILTER (NOT requestable) AS unrequestable_months,
       CASE WHEN bool_or(requestable) THEN CAST(json_object(
           'id', CAST(dataset_id AS VARCHAR),
           'selectedFilterIds', list_sort(list_distinct(flatten(list(filters) FILTER (requestable))))
       ) AS VARCHAR) END AS json_text
FROM looked_up
GROUP BY dataset_id, year_no
