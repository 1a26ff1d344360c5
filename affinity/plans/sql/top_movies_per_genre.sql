WITH pairs AS (
    SELECT user_id, movie_id, avg(rating) AS rating
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY user_id, movie_id
),
movie_genres AS (
    SELECT movie_id, genre_idx, genre FROM movies JOIN genres ON genre_flags[genre_idx + 1] = '1'
),
contenders AS (
    SELECT movie_id, count(*) AS rater_count, round(avg(rating), 9) AS rating_mean
    FROM pairs
    GROUP BY movie_id
    HAVING rater_count >= 20
)
SELECT genre_idx, genre,
       (row_number() OVER (PARTITION BY genre_idx ORDER BY rating_mean DESC, rater_count DESC, movie_id))::INT AS place,
       movie_id, title, rater_count, rating_mean
FROM contenders JOIN movie_genres USING (movie_id) JOIN movies USING (movie_id)
QUALIFY place <= 10
