WITH fans AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND rating >= 5
),
peers AS (
    SELECT user_id, occupation FROM user_profiles WHERE age BETWEEN 15 AND 35 AND occupation IS NOT NULL
)
SELECT movie_id, title, occupation, count(*) AS friend_count, list(user_id ORDER BY user_id)[:10] AS friend_ids
FROM fans JOIN peers USING (user_id) JOIN movies USING (movie_id) SEMI JOIN user_factors USING (user_id)
GROUP BY movie_id, title, occupation
