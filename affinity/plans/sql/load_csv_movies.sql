WITH movie_fields AS (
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
)
SELECT movie_id, title, if(names = '', [], string_split(names, '|')) AS genre_list FROM catalogue
