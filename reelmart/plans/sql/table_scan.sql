SELECT * FROM warehouse_movies
