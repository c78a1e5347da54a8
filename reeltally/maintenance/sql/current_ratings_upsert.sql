SELECT * FROM current_votes
