-- uses: request_logs
SELECT mid, len(offsets) AS logs, offsets[(len(offsets) + 1) // 2] AS median_offset_ms,
       offsets[1] AS min_offset_ms, offsets[-1] AS max_offset_ms
FROM (
    SELECT mid, list_sort(list(client_time - ts)) AS offsets
    FROM request_logs WHERE mid IS NOT NULL AND client_time IS NOT NULL GROUP BY mid
)
