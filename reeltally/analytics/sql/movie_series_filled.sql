WITH rated AS (
    SELECT movie_id, week_start, count(*) AS n,
           floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS mean
    FROM dated_ratings
    GROUP BY movie_id, week_start
), weeks AS (
    SELECT movie_id,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE
               AS week_start
    FROM rated
    GROUP BY movie_id
)
SELECT w.movie_id, w.week_start,
       CASE WHEN w.week_start = r.week_start THEN n ELSE 0 END AS ratings_count,
       mean AS last_avg_rating, ((w.week_start - r.week_start) // 7)::INTEGER AS weeks_since_rated
FROM weeks w ASOF JOIN rated r ON r.movie_id = w.movie_id AND r.week_start <= w.week_start
