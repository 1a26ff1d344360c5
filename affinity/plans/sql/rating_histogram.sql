WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)
SELECT rating + 0.0 AS rating, count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
       count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER (ORDER BY rating) / sum(count(*)) OVER () AS cumulative_share
FROM usable
GROUP BY usable.rating
