WITH pairs AS (
    SELECT user_id, movie_id, avg(rating) AS rating
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY user_id, movie_id
)
SELECT user_id, movie_id, rating, list_dot_product(u.features, m.features) AS prediction
FROM pairs JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
