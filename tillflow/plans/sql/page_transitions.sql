-- uses: distinct_events
SELECT pgid, npgid, count(*) AS moves, count(DISTINCT mid) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY pgid) AS share
FROM distinct_events
WHERE pgid IS NOT NULL
GROUP BY pgid, npgid
