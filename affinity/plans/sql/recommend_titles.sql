WITH scores AS (
    SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score
    FROM user_factors u, movie_factors m
),
picks AS (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
    FROM scores
    QUALIFY place <= 5
)
SELECT user_id, list(movie_id ORDER BY place) AS movie_ids, list(title ORDER BY place) AS top_titles,
       string_agg(coalesce(title, ''), '|' ORDER BY place) AS titles_text
FROM picks LEFT JOIN movies USING (movie_id)
GROUP BY user_id
