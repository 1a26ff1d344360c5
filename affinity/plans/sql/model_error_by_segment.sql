WITH pairs AS (
    SELECT user_id, movie_id, avg(rating) AS rating
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY user_id, movie_id
),
predicted AS (
    SELECT pairs.*, list_dot_product(u.features, m.features) AS prediction
    FROM pairs LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
),
movie_genres AS (
    SELECT movie_id, genre_idx, genre FROM movies JOIN genres ON genre_flags[genre_idx + 1] = '1'
),
segmented AS (
    SELECT 'occupation' AS dimension, occupation AS segment, rating, prediction
    FROM predicted LEFT JOIN user_profiles USING (user_id)
    UNION ALL
    SELECT 'genre', genre, rating, prediction
    FROM predicted JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) USING (movie_id)
)
SELECT dimension, segment, count(*) AS rated_pairs, count(prediction) AS scored_pairs,
       avg(rating) FILTER (prediction IS NOT NULL) AS rating_mean, avg(prediction) AS prediction_mean,
       sqrt(avg(pow(rating - prediction, 2))) AS rmse
FROM segmented
GROUP BY dimension, segment
