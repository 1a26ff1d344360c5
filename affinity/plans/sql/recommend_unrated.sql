WITH rated AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
scores AS (
    SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score
    FROM user_factors u, movie_factors m
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT AS place,
       movie_id, title, score
FROM scores JOIN movies USING (movie_id) ANTI JOIN rated USING (user_id, movie_id)
QUALIFY place <= 5
