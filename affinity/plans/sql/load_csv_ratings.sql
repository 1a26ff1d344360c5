WITH delivered AS (
    SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, f[3]::DOUBLE AS rating,
           CASE WHEN f[4] SIMILAR TO '[0-9]{1,18}' THEN f[4]::BIGINT END AS rated_at
    FROM (SELECT string_split(line, ',') AS f FROM rating_csv_lines WHERE line_no <> 1)
    WHERE len(f) = 4
      AND f[1] SIMILAR TO '[0-9]{1,18}'
      AND f[2] SIMILAR TO '[0-9]{1,18}'
      AND f[3] SIMILAR TO '[0-9]+([.][0-9]+)?'
)
SELECT * FROM delivered
