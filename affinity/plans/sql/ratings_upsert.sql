WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
delivered AS (
    SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, f[3]::DOUBLE AS rating,
           CASE WHEN f[4] SIMILAR TO '[0-9]{1,18}' THEN f[4]::BIGINT END AS rated_at
    FROM (SELECT string_split(line, ',') AS f FROM rating_csv_lines WHERE line_no <> 1)
    WHERE len(f) = 4
      AND f[1] SIMILAR TO '[0-9]{1,18}'
      AND f[2] SIMILAR TO '[0-9]{1,18}'
      AND f[3] SIMILAR TO '[0-9]+([.][0-9]+)?'
),
rivals AS (
    SELECT *, true AS is_stored FROM usable UNION ALL BY NAME SELECT *, false AS is_stored FROM delivered
)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM rivals
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC, is_stored DESC
) = 1
