WITH verdicts AS (
    SELECT file_name, string_split(line, ',') AS f,
           len(f) = 4 AND f[1] SIMILAR TO '[0-9]{1,18}' AND f[2] SIMILAR TO '[0-9]{1,18}'
                      AND f[3] SIMILAR TO '[0-9]+([.][0-9]+)?' AS is_good
    FROM rating_csv_lines
    WHERE line_no <> 1
)
SELECT file_name, count(*) FILTER (is_good) AS loaded_lines, count(*) FILTER (NOT is_good) AS quarantined_lines,
       sum(CASE WHEN is_good THEN f[3]::DOUBLE ELSE 0 END) AS rating_sum
FROM verdicts
GROUP BY file_name
