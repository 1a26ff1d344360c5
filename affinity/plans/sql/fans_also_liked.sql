WITH fans AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND rating >= 5
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS fan_count FROM fans
)
SELECT a.movie_id, (row_number() OVER (PARTITION BY a.movie_id ORDER BY count(*) DESC, b.movie_id))::INT AS place,
       b.movie_id AS other_id, count(*) AS shared_fans,
       count(*) / (a.fan_count + b.fan_count - count(*)) AS jaccard
FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.fan_count, b.fan_count
QUALIFY place <= 10
