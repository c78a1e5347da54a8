-- The non-blank movie lines, with their fields as text and typed.
WITH split AS (
    SELECT [
        nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM movie_lines
    WHERE trim(csv_line, ' ') <> ''
)
SELECT fields,
       CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(fields[1]) AS BIGINT) END AS movie_id,
       fields[2] AS title, fields[3] AS genres
FROM split
