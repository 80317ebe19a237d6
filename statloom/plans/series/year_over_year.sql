SELECT dataset_id, region_code, type_code, goods_code, month_start, value,
    CASE
        WHEN type_code = '01' AND count(positive) OVER twelve = 12 THEN 100 * product(positive / 100) OVER twelve
        WHEN type_code = '02' THEN value
        WHEN type_code IN ('10', '1') THEN 100 * value / max(positive) OVER year_before
    END AS yearly_index
FROM (SELECT *, CASE WHEN value > 0 THEN value END AS positive FROM {current_observations})
WINDOW twelve AS (PARTITION BY dataset_id, region_code, type_code, goods_code ORDER BY month_no RANGE 11 PRECEDING),
    year_before AS (
        PARTITION BY dataset_id, region_code, type_code, goods_code
        ORDER BY month_no RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING
    )
QUALIFY yearly_index IS NOT NULL
