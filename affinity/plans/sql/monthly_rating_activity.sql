WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
dated AS (
    SELECT *, date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month_start,
           rated_at = min(rated_at) OVER (PARTITION BY user_id) AS is_first
    FROM usable
    WHERE rated_at IS NOT NULL
),
months AS (
    SELECT month_start, count(*) AS rating_count, avg(rating) AS rating_mean,
           count(DISTINCT user_id) AS active_users, count(DISTINCT movie_id) AS rated_movies,
           count(DISTINCT user_id) FILTER (is_first) AS new_users
    FROM dated
    GROUP BY month_start
)
SELECT *, (sum(new_users) OVER (ORDER BY month_start))::BIGINT AS users_so_far FROM months
