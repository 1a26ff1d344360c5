WITH rating_lines AS (
    SELECT 'rating_tab_lines' AS source_table, *, string_split(line, chr(9)) AS f, false AS is_header
    FROM rating_tab_lines
    UNION ALL
    SELECT 'rating_csv_lines', *, string_split(line, ','), line_no = 1 FROM rating_csv_lines
),
verdicts AS (
    SELECT source_table, file_name, line_no, is_header OR len(f) = 4 AS count_ok,
           is_header OR (f[1] SIMILAR TO '[0-9]{1,18}' AND f[2] SIMILAR TO '[0-9]{1,18}'
                         AND f[3] SIMILAR TO '[0-9]+([.][0-9]+)?') AS values_ok
    FROM rating_lines
    UNION ALL
    SELECT 'movie_pipe_lines', file_name, line_no, len(f) >= 2, f[1] SIMILAR TO '[0-9]{1,18}'
    FROM (SELECT *, string_split(line, '|') AS f FROM movie_pipe_lines)
    UNION ALL
    SELECT 'user_lines', file_name, line_no, len(f) = 5,
           f[1] SIMILAR TO '[0-9]{1,18}' AND f[2] SIMILAR TO '[0-9]{1,9}'
    FROM (SELECT *, string_split(line, '|') AS f FROM user_lines)
)
SELECT source_table, file_name, count(*) AS line_count,
       count(*) FILTER (NOT count_ok) AS wrong_field_count,
       count(*) FILTER (count_ok AND NOT values_ok) AS bad_value_count,
       min(line_no) FILTER (NOT (count_ok AND values_ok)) AS first_bad_line_no,
       first_bad_line_no IS NULL AS is_clean
FROM verdicts
GROUP BY source_table, file_name
