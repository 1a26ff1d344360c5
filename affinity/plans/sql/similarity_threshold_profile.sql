WITH nonzero AS (
    SELECT * FROM movie_factors WHERE list_dot_product(features, features) > 0
),
cosines AS (
    SELECT a.movie_id, b.movie_id AS other_id,
           round(list_cosine_similarity(a.features, b.features), 9) AS similarity
    FROM nonzero a JOIN nonzero b ON a.movie_id <> b.movie_id
),
movie_genres AS (
    SELECT movie_id, genre_idx, genre FROM movies JOIN genres ON genre_flags[genre_idx + 1] = '1'
),
links AS (
    SELECT *, EXISTS (
        SELECT * FROM movie_genres a JOIN movie_genres b USING (genre_idx)
        WHERE a.movie_id = c.movie_id AND b.movie_id = c.other_id
    ) AS same_genre
    FROM cosines c
    WHERE similarity >= 0.5
)
SELECT threshold, count(*) FILTER (movie_id < other_id) AS pair_count, count(DISTINCT movie_id) AS movie_count,
       count(*) FILTER (movie_id < other_id AND same_genre) AS same_genre_pairs
FROM (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9])::DOUBLE AS threshold) LEFT JOIN links ON similarity >= threshold
GROUP BY threshold
