SELECT id AS user_id, login_name, user_level, gender, msg_id,
       CASE WHEN regexp_full_match(birthday, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(birthday AS DATE) END AS birthday,
       make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM user_info
