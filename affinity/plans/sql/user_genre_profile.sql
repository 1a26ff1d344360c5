WITH pairs AS (
    SELECT user_id, movie_id, avg(rating) AS rating
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY user_id, movie_id
),
movie_genres AS (
    SELECT movie_id, genre_idx, genre FROM movies JOIN genres ON genre_flags[genre_idx + 1] = '1'
),
catalogued AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS pair_count FROM pairs SEMI JOIN movies USING (movie_id)
)
SELECT user_id, genre_idx, genre, count(*) AS movie_count, avg(rating) AS rating_mean,
       count(*) / pair_count AS share,
       (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre_idx))::INT AS place
FROM catalogued JOIN movie_genres USING (movie_id)
GROUP BY user_id, genre_idx, genre, pair_count
