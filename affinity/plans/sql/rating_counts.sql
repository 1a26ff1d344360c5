WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)
SELECT count(*) AS rating_count,
       count(DISTINCT user_id) AS user_count,
       count(DISTINCT movie_id) AS movie_count,
       count(DISTINCT (user_id, movie_id)) AS pair_count,
       avg(rating) AS rating_mean,
       pair_count / nullif(user_count::DOUBLE * movie_count, 0) AS density
FROM usable
