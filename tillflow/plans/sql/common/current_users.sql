-- uses: user_messages
SELECT * FROM user_messages
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY msg_id DESC) = 1
