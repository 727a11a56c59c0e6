"""Analytics on silver and the marts: top titles, adjusted ratings, similarity and estimates."""
