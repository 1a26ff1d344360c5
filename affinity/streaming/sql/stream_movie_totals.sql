WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)
SELECT movie_id, count(*) AS rating_count, sum(rating) AS rating_sum, avg(rating) AS rating_mean,
       max(rated_at) AS last_rated_at
FROM usable
GROUP BY movie_id
