SELECT DISTINCT movie_id, title, lower(trim(part, ' ')) AS genre
FROM (SELECT movie_id, title, unnest(string_split(genres, '|')) AS part FROM movie_catalog)
WHERE trim(part, ' ') <> ''
