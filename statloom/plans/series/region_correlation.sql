WITH observations AS (SELECT * FROM {current_observations})
SELECT dataset_id, type_code, goods_code, a.region_code AS region_a, b.region_code AS region_b,
    CAST(count(*) AS INTEGER) AS months,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM observations a
JOIN observations b USING (dataset_id, type_code, goods_code, month_start)
WHERE a.region_code < b.region_code
GROUP BY dataset_id, type_code, goods_code, a.region_code, b.region_code
HAVING count(*) >= 24
