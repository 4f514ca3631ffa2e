-- uses: sold_lines, current_users
SELECT s.*, u.gender AS user_gender, u.user_level,
       CASE WHEN s.dt >= u.birthday THEN CAST((s.dt - u.birthday) // 365 AS INTEGER) END AS user_age
FROM sold_lines s
LEFT JOIN current_users u USING (user_id)
