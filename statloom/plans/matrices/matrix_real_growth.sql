WITH cells AS (SELECT * FROM {current_cells}),
codes AS (
    SELECT member_name, min(code) AS region_code FROM dimension_members WHERE dim_role = 'region' GROUP BY ALL
), prices AS (
    SELECT region_code, month_start, median(value) AS price_index
    FROM {current_observations}
    WHERE type_code = '01' AND value > 0
    GROUP BY ALL
)
SELECT c.source_id, c.region, c.cell_date, c.value / e.value AS nominal_ratio, codes.region_code, price_index,
    100 * nominal_ratio / price_index AS real_ratio
FROM cells c
JOIN cells e ON e.source_id = c.source_id AND e.region = c.region AND e.cell_date = c.cell_date - INTERVAL 1 MONTH
LEFT JOIN codes ON member_name = c.region
LEFT JOIN prices p ON p.region_code = codes.region_code AND p.month_start = e.cell_date
WHERE day(c.cell_date) = 1 AND e.value > 0
