SELECT DISTINCT *,
       CAST(epoch_ms(ts) AS DATE) AS log_date,
       strftime(epoch_ms(ts), '%H') AS log_hour
FROM event_logs
