WITH csv_fields AS (
    SELECT unnest(regexp_extract(
        line, '^([0-9]{1,18}),([^,"]*|"(?:[^"]|"")*"),([^,"]*|"(?:[^"]|"")*")$', ['id', 'title', 'names']
    ))
    FROM movie_csv_lines
    WHERE line_no <> 1
),
entries AS (
    SELECT 'movie_csv_lines' AS source_table, id::BIGINT AS movie_id,
           if(title LIKE '"%', replace(title[2:-2], '""', '"'), title) AS title
    FROM csv_fields
    WHERE id <> ''
    UNION ALL
    SELECT 'movie_pipe_lines', f[1]::BIGINT, f[2]
    FROM (SELECT string_split(line, '|') AS f FROM movie_pipe_lines)
    WHERE len(f) >= 2 AND f[1] SIMILAR TO '[0-9]{1,18}'
),
compared AS (
    SELECT *, title <> min(title) OVER (PARTITION BY source_table, movie_id) AS is_other_title FROM entries
)
SELECT source_table, count(*) AS good_lines, count(DISTINCT (movie_id, title)) AS catalog_count,
       count(DISTINCT movie_id) AS movie_count,
       count(DISTINCT movie_id) FILTER (is_other_title) AS ambiguous_movies,
       count(DISTINCT movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS new_movies
FROM compared
GROUP BY source_table
