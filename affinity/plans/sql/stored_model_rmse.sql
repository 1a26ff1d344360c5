WITH pairs AS (
    SELECT user_id, movie_id, avg(rating) AS rating
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY user_id, movie_id
),
predicted AS (
    SELECT pairs.*, list_dot_product(u.features, m.features) AS prediction
    FROM pairs LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)
SELECT count(*) AS rated_pairs, count(prediction) AS scored_pairs, sqrt(avg(pow(rating - prediction, 2))) AS rmse
FROM predicted
