-- uses: order_messages
WITH batch AS (
    SELECT id, user_id, create_time,
           user_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM order_messages known
               WHERE known.user_id = m.user_id AND known.arrived_at < TIMESTAMP '2019-03-04'
           ) AS new_buyer
    FROM order_messages m
    WHERE arrived_at >= TIMESTAMP '2019-03-04'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_id DESC) = 1
)
SELECT *, (new_buyer AND row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1)::INTEGER
              AS order_flag
FROM batch
