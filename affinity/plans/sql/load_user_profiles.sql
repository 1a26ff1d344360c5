WITH delivered AS (
    SELECT f[1]::BIGINT AS user_id, f[2]::INT AS age, f[3] AS sex, f[4] AS occupation, f[5] AS zip_code
    FROM (SELECT *, string_split(line, '|') AS f FROM user_lines)
    WHERE len(f) = 5 AND f[1] SIMILAR TO '[0-9]{1,18}' AND f[2] SIMILAR TO '[0-9]{1,9}'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, if(user_id IN (SELECT user_id FROM user_profiles), 'replaced', 'inserted') AS outcome FROM delivered
UNION ALL
SELECT user_id, age, sex, occupation, zip_code, 'kept' FROM user_profiles ANTI JOIN delivered USING (user_id)
