SELECT job_id, updated_at AS last_heard_at,
       CASE WHEN updated_at >= (SELECT max(updated_at) FROM job_ledger) - INTERVAL 15 MINUTES
            THEN 'RUNNING' ELSE 'EXTRACTED' END AS status
FROM job_ledger
WHERE job_ledger.status = 'RUNNING'
