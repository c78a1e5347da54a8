-- The non-blank rating lines, with their fields as text and typed.
WITH split AS (
    SELECT *, [
        nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM rating_lines
    WHERE trim(csv_line, ' ') <> ''
), typed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f) AS BIGINT) END
        FOR f IN fields[1:4]
    ] AS integers,
    CASE WHEN regexp_full_match(
        fields[3], ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *'
    ) THEN TRY_CAST(trim(fields[3]) AS DOUBLE) END AS rating
    FROM split
)
SELECT line_id, file_name, run_key, csv_line, fields,
       integers[1] AS user_id, integers[2] AS movie_id, rating, integers[4] AS rating_ts,
       coalesce(rating BETWEEN 0.5 AND 5.0, false) AS is_valid,
       CASE WHEN rating_ts BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(rating_ts * 1000000) END AS rated_at,
       CAST(rated_at AS DATE) AS rating_date
FROM typed
