WITH RECURSIVE nonzero AS (
    SELECT * FROM movie_factors WHERE list_dot_product(features, features) > 0
),
cosines AS (
    SELECT a.movie_id, b.movie_id AS other_id,
           round(list_cosine_similarity(a.features, b.features), 9) AS similarity
    FROM nonzero a JOIN nonzero b ON a.movie_id <> b.movie_id
),
links AS MATERIALIZED (
    SELECT movie_id, other_id FROM cosines WHERE similarity >= 0.6
),
reach(movie_id, reached) AS (
    SELECT movie_id, movie_id FROM movie_factors
    UNION
    SELECT reach.movie_id, other_id FROM reach JOIN links ON links.movie_id = reached
)
SELECT movie_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.movie_id = reach.movie_id) AS link_count
FROM reach
GROUP BY movie_id
