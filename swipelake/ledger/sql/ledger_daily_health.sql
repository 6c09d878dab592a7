WITH dated AS (
    SELECT *, CAST(created_at AS DATE) AS created_date, max(updated_at) OVER () AS latest,
           count(*) OVER (PARTITION BY CAST(created_at AS DATE), job_name, status, error_message)
               AS alike
    FROM job_ledger
)
SELECT created_date, job_name, count(*) AS jobs,
       count(*) FILTER (status = 'TRANSFORMED') AS transformed,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status IN ('CREATED', 'EXTRACTED', 'RUNNING')
                        AND (updated_at IS NULL OR updated_at < latest - INTERVAL 900 SECOND))
           AS stuck,
       first(error_message ORDER BY alike DESC, error_message)
           FILTER (status = 'FAILED' AND error_message IS NOT NULL) AS top_error
FROM dated
GROUP BY ALL
