-- uses: request_logs
SELECT log_date, log_hour, count(*) AS devices,
       (sum(count(*)) OVER (PARTITION BY log_date))::BIGINT AS day_total
FROM (
    SELECT log_date, mid, min(log_hour) AS log_hour
    FROM request_logs WHERE topic = 'startup' AND mid IS NOT NULL GROUP BY ALL
)
GROUP BY log_date, log_hour
