WITH lengths AS (
    SELECT CAST(event_time AS DATE) AS stage_date, status,
           (epoch_us(lead(event_time) OVER (PARTITION BY job_id ORDER BY event_seq))
            - epoch_us(event_time)) / 1000000 AS seconds
    FROM (SELECT DISTINCT * FROM job_events)
)
SELECT stage_date, status, count(*) AS stays,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(seconds) AS max_seconds, count(*) FILTER (seconds > 300) AS over_target
FROM lengths
WHERE status IN ('CREATED', 'EXTRACTED', 'RUNNING') AND seconds >= 0
GROUP BY ALL
