SELECT o.dataset_id, coalesce(ancestor_code, goods_code) AS group_code, type_code, month_start,
    count(*) AS observations, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM {current_observations} o
LEFT JOIN {code_hierarchy_closure} c ON c.dataset_id = o.dataset_id AND c.concept = 's_GOODS' AND c.code = o.goods_code
WHERE goods_code <> ''
GROUP BY ALL
