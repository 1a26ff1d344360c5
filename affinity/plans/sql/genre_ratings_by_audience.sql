WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
movie_genres AS (
    SELECT movie_id, genre_idx, genre FROM movies JOIN genres ON genre_flags[genre_idx + 1] = '1'
),
audience AS (
    SELECT user_id, occupation, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_decade FROM user_profiles
)
SELECT genre_idx, genre,
       ['both', 'occupation', 'age', 'all'][grouping(occupation, age_decade) + 1] AS breakdown,
       occupation, age_decade,
       count(*) AS rating_count, count(DISTINCT user_id) AS user_count, avg(rating) AS rating_mean
FROM usable JOIN movie_genres USING (movie_id) JOIN audience USING (user_id)
GROUP BY genre_idx, genre, CUBE (occupation, age_decade)
