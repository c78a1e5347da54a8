"""Analytics on movies, genres and raters."""
