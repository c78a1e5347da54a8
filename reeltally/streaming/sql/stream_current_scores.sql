SELECT movie_id, count(*) AS voters, floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_vote
FROM current_votes
GROUP BY movie_id
