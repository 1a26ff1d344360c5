WITH dictionary AS (
    SELECT f[2]::BIGINT AS genre_idx, arg_max(f[1], line_no) AS genre
    FROM (SELECT line_no, string_split(line, '|') AS f FROM genre_lines)
    WHERE f[2] SIMILAR TO '[0-9]{1,9}'
    GROUP BY genre_idx
),
good AS (
    SELECT file_name, line_no, string_split(line, '|') AS f
    FROM movie_pipe_lines
    WHERE len(f) >= 2 AND f[1] SIMILAR TO '[0-9]{1,18}'
),
decoded AS (
    SELECT file_name, line_no, list(genre ORDER BY genre_idx) FILTER (genre IS NOT NULL) AS names,
           count(*) - count(genre) AS unnamed
    FROM (SELECT file_name, line_no, unnest(f[6:]) AS flag, generate_subscripts(f[6:], 1) - 1 AS genre_idx FROM good)
    LEFT JOIN dictionary USING (genre_idx)
    WHERE flag = '1'
    GROUP BY file_name, line_no
)
SELECT f[1]::BIGINT AS movie_id, f[2] AS title, coalesce(names, []) AS genre_list,
       coalesce(unnamed, 0)::INT AS unknown_flags
FROM good LEFT JOIN decoded USING (file_name, line_no)
