WITH rated AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
scores AS (
    SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score
    FROM user_factors u, movie_factors m
)
SELECT 'model' AS output_name, count(*) AS record_count,
       coalesce(sum(list_dot_product(features, features)), 0) AS value_sum
FROM (SELECT features FROM user_factors UNION ALL SELECT features FROM movie_factors)
UNION ALL
SELECT 'predictions', count(*), coalesce(sum(score), 0) FROM scores SEMI JOIN rated USING (user_id, movie_id)
UNION ALL
SELECT 'recommendations', count(*), coalesce(sum(score), 0)
FROM (SELECT score FROM scores QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC) <= 5)
