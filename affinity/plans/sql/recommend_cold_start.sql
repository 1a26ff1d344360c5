WITH rated AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
fans AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND rating >= 5
),
overall AS (
    SELECT movie_id, title, count(*) AS all_fans FROM fans JOIN movies USING (movie_id) GROUP BY movie_id, title
),
by_group AS (
    SELECT movie_id, occupation, count(*) AS fan_count
    FROM fans JOIN user_profiles USING (user_id)
    GROUP BY movie_id, occupation
),
offers AS (
    SELECT u.user_id, o.movie_id, title, coalesce(fan_count, 0) AS group_fans, all_fans
    FROM (SELECT * FROM user_profiles ANTI JOIN user_factors USING (user_id)) u
    JOIN overall o ON true
    LEFT JOIN by_group g ON g.movie_id = o.movie_id AND g.occupation IS NOT DISTINCT FROM u.occupation
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY group_fans DESC, all_fans DESC, movie_id))::INT AS place,
       movie_id, title, group_fans, all_fans
FROM offers ANTI JOIN rated USING (user_id, movie_id)
QUALIFY place <= 5
