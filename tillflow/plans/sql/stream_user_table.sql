-- uses: user_messages
SELECT user_id, login_name, user_level, birthday, gender, msg_id,
       min(arrived_at) OVER (PARTITION BY user_id) AS first_seen_at, arrived_at AS updated_at
FROM user_messages
QUALIFY msg_id = max(msg_id) OVER (PARTITION BY user_id)
