WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
predicted AS (
    SELECT usable.*, list_dot_product(u.features, m.features) AS prediction
    FROM usable LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)
SELECT make_timestamp(rated_at * 1000000)::DATE AS rating_day, count(*) AS rating_count,
       count(prediction) AS scored_count, sqrt(avg(pow(rating - prediction, 2))) AS rmse
FROM predicted
WHERE rated_at IS NOT NULL
GROUP BY rating_day
