SELECT * FROM staged WHERE vote_average >= 7
