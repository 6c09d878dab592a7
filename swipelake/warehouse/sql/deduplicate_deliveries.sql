SELECT t.* EXCLUDE (job_id),
       first(job_id ORDER BY created_at NULLS LAST, job_id) AS first_job_id, count(*) AS copies
FROM card_txns t LEFT JOIN job_ledger USING (job_id)
GROUP BY ALL
