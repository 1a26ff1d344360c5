WITH vectors AS (
    SELECT 'user' AS side, user_id AS id, features FROM user_factors
    UNION ALL
    SELECT 'movie', movie_id, features FROM movie_factors
)
SELECT side, id, len(features)::INT AS model_rank, sqrt(list_dot_product(features, features)) AS norm FROM vectors
