-- uses: request_logs
WITH sent AS (
    SELECT topic, topic_logs, log_date, f.key AS field_name,
           CASE WHEN f.type = 'VARCHAR' THEN 'string'
                WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(f.type) END AS json_type
    FROM (SELECT *, count(*) OVER (PARTITION BY topic) AS topic_logs FROM request_logs),
         json_each(body) f
)
SELECT topic, field_name, json_type, count(*) AS logs, count(*) / max(topic_logs) AS share,
       min(log_date) AS first_date, max(log_date) AS last_date
FROM sent
GROUP BY ALL
