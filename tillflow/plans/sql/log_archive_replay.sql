-- uses: request_logs
SELECT * EXCLUDE (client_time, body) FROM request_logs
