WITH fans AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND rating >= 5
)
SELECT user_id, age
FROM fans JOIN user_profiles USING (user_id) SEMI JOIN user_factors USING (user_id) SEMI JOIN movies USING (movie_id)
WHERE movie_id = 1 AND age BETWEEN 15 AND 35 AND occupation = 'programmer'
