WITH delivered AS (
    SELECT f[1]::BIGINT AS movie_id, f[2] AS title, f[6:] AS genre_flags
    FROM (SELECT *, string_split(line, '|') AS f FROM movie_pipe_lines)
    WHERE len(f) >= 2 AND f[1] SIMILAR TO '[0-9]{1,18}'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT movie_id, coalesce(d.title, m.title) AS title, coalesce(d.genre_flags, m.genre_flags) AS genre_flags,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN d.movie_id IS NULL THEN 'kept'
            WHEN d.title IS DISTINCT FROM m.title OR d.genre_flags IS DISTINCT FROM m.genre_flags THEN 'updated'
            ELSE 'kept' END AS outcome
FROM movies m FULL JOIN delivered d USING (movie_id)
