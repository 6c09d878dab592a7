SELECT job_id, status, coalesce(held, 0) AS row_count,
       CASE WHEN l.job_id IS NULL THEN 'unregistered'
            WHEN status IN ('EXTRACTED', 'RUNNING') AND held IS NULL THEN 'missing_data'
            WHEN status IN ('EXTRACTED', 'RUNNING', 'TRANSFORMED') OR held IS NULL THEN 'ok'
            ELSE 'unpublished_data' END AS finding
FROM job_ledger l
FULL JOIN (SELECT job_id, count(*) AS held FROM card_txns GROUP BY ALL) t USING (job_id)
