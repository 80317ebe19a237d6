WITH cells AS (SELECT * FROM {current_cells})
SELECT c.source_id, c.region, c.cell_date, c.value,
    c.value / nullif(m.value, 0) AS month_ratio, c.value / nullif(y.value, 0) AS year_ratio,
    c.value / nullif(sum(c.value) OVER (PARTITION BY c.source_id, c.cell_date), 0) AS share,
    CAST(rank() OVER (PARTITION BY c.source_id, c.cell_date ORDER BY c.value DESC) AS INTEGER) AS value_rank
FROM cells c
LEFT JOIN cells m ON m.source_id = c.source_id AND m.region = c.region AND m.cell_date = c.cell_date - INTERVAL 1 MONTH
LEFT JOIN cells y ON y.source_id = c.source_id AND y.region = c.region AND y.cell_date = c.cell_date - INTERVAL 12 MONTH
