-- The records of rate and quote files that have a valid date.
WITH lines AS (
    SELECT file_id, source_id, landed_at, layout, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines FROM staged_csv)
    JOIN source_catalog USING (source_id)
    WHERE layout IN ('rate', 'quote')
), records AS (
    SELECT *, [trim(field, '"') FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,]*)', 1)] AS fields
    FROM lines
    WHERE line <> ''
), located AS (
    SELECT *, layout = 'rate' AND row_number() OVER file = 1 AS is_header,
        CASE layout WHEN 'rate' THEN list_position(first(fields) OVER file, 'Дата') ELSE 1 END AS date_at,
        CASE layout WHEN 'rate' THEN list_position(first(fields) OVER file, 'Ставка') ELSE 3 END AS value_at
    FROM records
    WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
), typed AS (
    SELECT file_id, source_id, landed_at, layout, line_no, {date(fields[date_at])} AS date_from,
        {number(fields[value_at])} AS value, {number(fields[2])} AS units
    FROM located
    WHERE NOT is_header AND value_at IS NOT NULL
)
SELECT *, lead(date_from, 1, DATE '2025-01-01') OVER (PARTITION BY file_id ORDER BY date_from, line_no) AS date_to
FROM typed
WHERE date_from IS NOT NULL
