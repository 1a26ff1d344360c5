WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)
SELECT (SELECT count(*) FROM ratings) AS total_rows,
       (SELECT count(*) FROM ratings) - count(*) AS unusable_rows,
       count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale_rows,
       count(*) FILTER (rated_at IS NULL OR rated_at = 0) AS undated_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM usable)) AS copied_rows,
       count(*) - count(DISTINCT (user_id, movie_id)) AS extra_pair_rows,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_profiles)) AS no_profile_rows,
       count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS no_catalog_rows,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_factors)) AS no_user_vector_rows,
       count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movie_factors)) AS no_movie_vector_rows
FROM usable
