WITH rated AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
scores AS (
    SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score
    FROM user_factors u, movie_factors m
),
movie_genres AS (
    SELECT movie_id, genre_idx, genre FROM movies JOIN genres ON genre_flags[genre_idx + 1] = '1'
),
favourites AS (
    SELECT user_id, genre_idx
    FROM rated JOIN movie_genres USING (movie_id)
    GROUP BY user_id, genre_idx
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre_idx) = 1
)
SELECT user_id, genre, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT AS place,
       movie_id, title, score
FROM scores
JOIN favourites USING (user_id)
JOIN movie_genres USING (movie_id, genre_idx)
JOIN movies USING (movie_id)
ANTI JOIN rated USING (user_id, movie_id)
QUALIFY place <= 5
