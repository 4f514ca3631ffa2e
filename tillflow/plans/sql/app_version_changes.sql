-- uses: startups
SELECT log_date, from_vs, vs AS to_vs, count(*) AS changes, count(DISTINCT mid) AS devices
FROM (
    SELECT *, lag(vs) OVER (PARTITION BY mid ORDER BY ts, log_id) AS from_vs
    FROM startups WHERE vs IS NOT NULL
)
WHERE from_vs <> vs
GROUP BY ALL
