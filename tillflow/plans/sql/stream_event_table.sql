-- uses: distinct_events
SELECT * EXCLUDE (arrived_at) FROM distinct_events
