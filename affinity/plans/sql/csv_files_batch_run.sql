WITH delivered AS (
    SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, f[3]::DOUBLE AS rating,
           CASE WHEN f[4] SIMILAR TO '[0-9]{1,18}' THEN f[4]::BIGINT END AS rated_at
    FROM (SELECT string_split(line, ',') AS f FROM rating_csv_lines WHERE line_no <> 1)
    WHERE len(f) = 4
      AND f[1] SIMILAR TO '[0-9]{1,18}'
      AND f[2] SIMILAR TO '[0-9]{1,18}'
      AND f[3] SIMILAR TO '[0-9]+([.][0-9]+)?'
),
movie_fields AS (
    SELECT unnest(regexp_extract(
        line, '^([0-9]{1,18}),([^,"]*|"(?:[^"]|"")*"),([^,"]*|"(?:[^"]|"")*")$', ['id', 'title', 'names']
    ))
    FROM movie_csv_lines
    WHERE line_no <> 1
),
catalogue AS (
    SELECT id::BIGINT AS movie_id,
           if(title LIKE '"%', replace(title[2:-2], '""', '"'), title) AS title,
           if(names LIKE '"%', replace(names[2:-2], '""', '"'), names) AS names
    FROM movie_fields
    WHERE id <> ''
),
errors AS (
    SELECT rating - list_dot_product(u.features, m.features) AS error
    FROM (SELECT user_id, movie_id, avg(rating) AS rating FROM delivered GROUP BY user_id, movie_id)
    JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
)
SELECT 'ALSmodel_20170401' AS model_folder, count(*) AS rating_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
       (SELECT count(*) FROM errors) AS scored_pairs,
       (SELECT sqrt(avg(error * error)) FROM errors) AS rmse,
       (SELECT count(DISTINCT (movie_id, title)) FROM catalogue) AS catalog_count
FROM delivered
