WITH steps AS (
    SELECT job_id, e.status AS to_status,
           coalesce(lag(e.status) OVER (PARTITION BY job_id ORDER BY event_seq), l.status)
               AS from_status
    FROM (SELECT DISTINCT * FROM job_events) e LEFT JOIN job_ledger l USING (job_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT job_id) AS jobs,
       CASE WHEN from_status IS NULL THEN to_status = 'CREATED'
            WHEN from_status = 'CREATED' THEN to_status IN ('EXTRACTED', 'FAILED')
            WHEN from_status = 'EXTRACTED' THEN to_status = 'RUNNING'
            WHEN from_status = 'RUNNING' THEN to_status IN ('TRANSFORMED', 'FAILED')
            ELSE false END AS is_legal
FROM steps
GROUP BY from_status, to_status
