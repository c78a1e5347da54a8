WITH steps AS (
    SELECT movie_id, changed_at AS valid_from, NOT is_delete AS listed, title, genres
    FROM effective_changes
    UNION ALL
    SELECT movie_id, NULL, true, title, genres FROM movie_catalog WHERE movie_id IS NOT NULL
), altering AS (
    SELECT *
    FROM steps
    QUALIFY (listed, title, genres) IS DISTINCT FROM
        lag((listed, title, genres)) OVER (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
)
SELECT movie_id, (count(*) FILTER (listed) OVER in_order)::INTEGER AS version_no, title, genres,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM altering
WINDOW in_order AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
QUALIFY listed
