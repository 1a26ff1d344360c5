WITH nonzero AS (
    SELECT * FROM movie_factors WHERE list_dot_product(features, features) > 0
),
cosines AS (
    SELECT a.movie_id, b.movie_id AS other_id,
           round(list_cosine_similarity(a.features, b.features), 9) AS similarity
    FROM nonzero a JOIN nonzero b ON a.movie_id <> b.movie_id
)
SELECT * FROM cosines WHERE similarity >= 0.6
