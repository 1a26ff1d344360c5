WITH fans AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND rating >= 5
),
peers AS (
    SELECT user_id, occupation FROM user_profiles WHERE age BETWEEN 15 AND 35 AND occupation IS NOT NULL
),
loves AS (
    SELECT * FROM fans JOIN peers USING (user_id)
)
SELECT a.user_id, (row_number() OVER (PARTITION BY a.user_id ORDER BY count(*) DESC, b.user_id))::INT AS place,
       b.user_id AS friend_id, count(*) AS shared_movies
FROM loves a JOIN loves b ON a.movie_id = b.movie_id AND a.occupation = b.occupation AND a.user_id <> b.user_id
GROUP BY a.user_id, b.user_id
QUALIFY place <= 10
