SELECT * FROM movie_catalog
