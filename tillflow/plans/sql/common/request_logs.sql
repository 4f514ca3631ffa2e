SELECT request_id, client_time, body,
       CASE WHEN (body ->> 'type') = 'startup' THEN 'startup' ELSE 'event' END AS topic,
       body ->> 'type' AS log_type, body ->> 'mid' AS mid, body ->> 'uid' AS uid,
       body ->> 'appid' AS appid, body ->> 'area' AS area, body ->> 'os' AS os,
       body ->> 'ch' AS ch, body ->> 'vs' AS vs, body ->> 'evid' AS evid,
       body ->> 'pgid' AS pgid, body ->> 'npgid' AS npgid, body ->> 'itemid' AS itemid,
       ts, CAST(epoch_ms(ts) AS DATE) AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
FROM (
    SELECT *, TRY_CAST(log_string AS JSON) AS body, epoch_us(received_at) // 1000 AS ts
    FROM app_logs
)
WHERE json_type(body) = 'OBJECT'
