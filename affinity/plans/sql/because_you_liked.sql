WITH rated AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
fans AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND rating >= 5
),
nonzero AS (
    SELECT * FROM movie_factors WHERE list_dot_product(features, features) > 0
),
cosines AS (
    SELECT a.movie_id, b.movie_id AS other_id,
           round(list_cosine_similarity(a.features, b.features), 9) AS similarity
    FROM nonzero a JOIN nonzero b ON a.movie_id <> b.movie_id
),
offers AS (
    SELECT user_id, other_id AS movie_id, fans.movie_id AS liked_movie_id, similarity
    FROM fans JOIN cosines USING (movie_id)
    WHERE similarity >= 0.6
    QUALIFY row_number() OVER (PARTITION BY user_id, other_id ORDER BY similarity DESC, fans.movie_id) = 1
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, movie_id))::INT AS place,
       movie_id, liked_movie_id, similarity
FROM offers ANTI JOIN rated USING (user_id, movie_id)
QUALIFY place <= 5
