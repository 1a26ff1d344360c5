WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
predicted AS (
    SELECT usable.*, list_dot_product(u.features, m.features) AS prediction
    FROM usable LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
),
history AS (
    SELECT * FROM usable WHERE rated_at < 1475280000
),
tested AS (
    SELECT *, (SELECT coalesce(avg(rating), 0) FROM history) AS global_mean
    FROM predicted
    LEFT JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM history GROUP BY movie_id) USING (movie_id)
    LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM history GROUP BY user_id) USING (user_id)
    WHERE rated_at >= 1475280000
),
guesses AS (
    SELECT rating, global_mean, unnest([1, 2, 3, 4]) AS number,
           unnest([global_mean, movie_mean, user_mean, prediction]) AS guess
    FROM tested
)
SELECT predictor, count(rating) AS test_rows, count(rating) - count(guess) AS fallback_rows,
       sqrt(avg(pow(rating - coalesce(guess, global_mean), 2))) AS rmse,
       avg(abs(rating - coalesce(guess, global_mean))) AS mae
FROM (VALUES (1, 'global_mean'), (2, 'movie_mean'), (3, 'user_mean'), (4, 'stored_model')) p(number, predictor)
LEFT JOIN guesses USING (number)
GROUP BY predictor
