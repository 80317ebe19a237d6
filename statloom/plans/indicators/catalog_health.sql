WITH fetched AS (
    SELECT source_id, count(*) AS fetches, count(*) FILTER (coalesce(html, '') = '') AS failed_fetches,
        max(fetched_at) FILTER (html <> '') AS last_good_at, count(DISTINCT nullif(html, '')) AS versions
    FROM fetched_pages
    GROUP BY source_id
), listed AS (
    SELECT source_id, count(*) OVER (PARTITION BY physical_name) > 1 AS name_clash FROM source_catalog
)
SELECT source_id, name_clash IS NOT NULL AS catalogued, coalesce(fetches, 0) AS fetches,
    coalesce(failed_fetches, 0) AS failed_fetches, last_good_at,
    CAST(DATE '2025-01-01' - {utc_date(last_good_at)} AS INTEGER) AS age_days,
    coalesce(versions, 0) AS versions, coalesce(name_clash, false) AS name_clash
FROM listed
FULL JOIN fetched USING (source_id)
