WITH starts AS (
    SELECT *, make_timestamp(epoch_us(arrived_at)) AS valid_from
    FROM user_info
    QUALIFY [login_name, user_level, birthday, gender] IS DISTINCT FROM
            lag([login_name, user_level, birthday, gender]) OVER (PARTITION BY id ORDER BY msg_id)
)
SELECT id AS user_id, (row_number() OVER versions)::INTEGER AS version_no,
       login_name, user_level, birthday, gender, valid_from,
       lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY id ORDER BY msg_id)
