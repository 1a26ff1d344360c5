WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)
SELECT movie_id, title, count(*) AS rating_count, sum(rating) AS rating_sum,
       avg(rating) AS rating_mean, count(DISTINCT user_id) AS rater_count
FROM usable LEFT JOIN movies USING (movie_id)
GROUP BY movie_id, title
