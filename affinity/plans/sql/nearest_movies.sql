WITH nonzero AS (
    SELECT * FROM movie_factors WHERE list_dot_product(features, features) > 0
),
cosines AS (
    SELECT a.movie_id, b.movie_id AS other_id,
           round(list_cosine_similarity(a.features, b.features), 9) AS similarity
    FROM nonzero a JOIN nonzero b ON a.movie_id <> b.movie_id
)
SELECT c.movie_id, (row_number() OVER (PARTITION BY c.movie_id ORDER BY similarity DESC, other_id))::INT AS place,
       other_id, title AS other_title, similarity
FROM cosines c LEFT JOIN movies ON movies.movie_id = other_id
QUALIFY place <= 10
