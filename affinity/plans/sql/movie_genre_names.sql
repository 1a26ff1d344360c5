WITH movie_genres AS (
    SELECT movie_id, genre_idx, genre FROM movies JOIN genres ON genre_flags[genre_idx + 1] = '1'
),
named AS (
    SELECT movie_id, list(genre ORDER BY genre_idx) AS names FROM movie_genres GROUP BY movie_id
)
SELECT movie_id, title, coalesce(names, []) AS genre_list,
       coalesce(array_to_string(names, ' '), '') AS genre_names,
       (coalesce(len([flag FOR flag IN genre_flags IF flag = '1']), 0) - len(genre_list))::INT AS unknown_flags
FROM movies LEFT JOIN named USING (movie_id)
