-- DuckDB counts edits in bytes, so each Cyrillic letter is first given a one-byte stand-in.
WITH labels AS (
    SELECT DISTINCT source_id, row_label FROM sheet_rows WHERE row_no >= 3 AND row_label IS NOT NULL
), spellings AS (
    SELECT text, translate(
        trim(regexp_replace(replace(replace(lower(text), 'ё', 'е'), 'обл.', 'область'), '[^\pL\p{Nd}]+', ' ', 'g')),
        'абвгдежзийклмнопрстуфхцчшщъыьэюя', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ!#$%&*'
    ) AS spelling
    FROM (SELECT row_label AS text FROM labels UNION SELECT member_name FROM dimension_members)
), matches AS (
    SELECT typed.text AS row_label, code AS region_code, member_name,
        CAST(levenshtein(typed.spelling, official.spelling) AS INTEGER) AS distance
    FROM dimension_members
    JOIN spellings official ON official.text = member_name
    JOIN spellings typed ON levenshtein(typed.spelling, official.spelling) <= 2
    WHERE dim_role = 'region'
    QUALIFY row_number() OVER (PARTITION BY typed.text ORDER BY distance, member_key) = 1
)
SELECT source_id, row_label, region_code, member_name, distance
FROM labels
LEFT JOIN matches USING (row_label)
