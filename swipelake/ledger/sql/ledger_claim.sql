SELECT job_id, raw_path,
       CAST(row_number() OVER (ORDER BY created_at NULLS LAST, job_id) AS INTEGER) AS claim_order,
       'RUNNING' AS status
FROM job_ledger
WHERE job_ledger.status = 'EXTRACTED'
QUALIFY claim_order <= 5
