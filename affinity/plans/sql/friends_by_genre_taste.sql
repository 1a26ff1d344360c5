WITH fans AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND rating >= 5
),
peers AS (
    SELECT user_id, occupation FROM user_profiles WHERE age BETWEEN 15 AND 35 AND occupation IS NOT NULL
),
movie_genres AS (
    SELECT movie_id, genre_idx, genre FROM movies JOIN genres ON genre_flags[genre_idx + 1] = '1'
),
tastes AS (
    SELECT user_id, occupation, genre_idx, count(*) AS loved,
           sqrt(sum(count(*) * count(*)) OVER (PARTITION BY user_id)) AS length
    FROM fans JOIN peers USING (user_id) JOIN movie_genres USING (movie_id)
    GROUP BY user_id, occupation, genre_idx
),
cosines AS (
    SELECT a.user_id, b.user_id AS friend_id, round(sum(a.loved * b.loved) / (a.length * b.length), 9) AS similarity
    FROM tastes a JOIN tastes b ON a.occupation = b.occupation AND a.genre_idx = b.genre_idx AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id, a.length, b.length
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, friend_id))::INT AS place,
       friend_id, similarity
FROM cosines
WHERE similarity > 0
QUALIFY place <= 10
