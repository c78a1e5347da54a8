SELECT movie_id, c.title AS old_title, d.title AS new_title, count(*) AS silver_rows,
       count(DISTINCT [rating_date]) AS gold_rows
FROM valid_ratings JOIN deciding_changes d USING (movie_id)
LEFT JOIN movie_catalog c USING (movie_id)
WHERE c.title IS DISTINCT FROM d.title
GROUP BY 1, 2, 3
