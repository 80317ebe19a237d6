SELECT *, {month_no(period_text)} AS month_no
FROM (
    SELECT DISTINCT record_id, dataset_id,
        [k FOR k IN series_key IF k.concept IN ('s_AREA', 's_TERR')][1].code AS region_code,
        [k FOR k IN series_key IF k.concept = 's_KIND'][1].code AS type_code,
        [k FOR k IN series_key IF k.concept = 's_GOODS'][1].code AS goods_code,
        [a FOR a IN attrs IF a.concept = 'EI'][1].attr_text AS unit_text,
        [a FOR a IN attrs IF a.concept = 'PERIOD'][1].attr_text AS period_text,
        [a FOR a IN attrs IF a.concept = 'NOTE'][1].attr_text AS note_text
    FROM sdmx_series
)
