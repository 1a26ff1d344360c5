WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
scores AS (
    SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score
    FROM user_factors u, movie_factors m
),
seen AS (
    SELECT user_id, movie_id FROM usable WHERE rated_at IS NULL OR rated_at < 1475280000
),
unseen AS (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
    FROM scores ANTI JOIN seen USING (user_id, movie_id)
),
judged AS (
    SELECT user_id, count(*) AS relevant_count, (count(*) FILTER (place <= 5))::INT AS hits,
           coalesce(sum(1 / log2(place + 1)) FILTER (place <= 5), 0) AS gain
    FROM unseen SEMI JOIN (SELECT * FROM usable WHERE rating >= 5) USING (user_id, movie_id)
    GROUP BY user_id
)
SELECT user_id, relevant_count, hits, hits / 5 AS precision_at5, hits / relevant_count AS recall_at5,
       gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(5, relevant_count))]) AS ndcg_at5
FROM judged
