WITH rated AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
scores AS (
    SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score
    FROM user_factors u, movie_factors m
),
picks AS (
    SELECT movie_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
    FROM scores
    QUALIFY place <= 5
)
SELECT m.movie_id, count(place) AS times_recommended, count(*) FILTER (place = 1) AS times_first,
       count(place) / (SELECT nullif(count(*), 0) FROM user_factors) AS user_share,
       (SELECT count(*) FROM rated WHERE rated.movie_id = m.movie_id) AS rater_count
FROM movie_factors m LEFT JOIN picks USING (movie_id)
GROUP BY m.movie_id
