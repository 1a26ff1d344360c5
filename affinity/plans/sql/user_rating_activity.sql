WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)
SELECT user_id, age, occupation,
       count(rating) AS rating_count, count(DISTINCT movie_id) AS movie_count,
       avg(rating) AS rating_mean, median(rating) AS rating_median,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM usable FULL JOIN user_profiles USING (user_id)
GROUP BY ALL
