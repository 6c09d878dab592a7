WITH jobs AS (
    SELECT *, CASE WHEN status IN ('RUNNING', 'EXTRACTED') THEN coalesce(held, 0) END AS processed
    FROM job_ledger
    LEFT JOIN (SELECT job_id, count(*) AS held FROM card_txns GROUP BY ALL) USING (job_id)
)
SELECT job_id, jobs.status AS old_status,
       CASE WHEN processed > 0 THEN 'TRANSFORMED'
            WHEN processed = 0 THEN 'FAILED'
            ELSE jobs.status END AS status,
       processed AS rows_processed,
       coalesce(processed, 0) > 0 OR processed_path IS NOT NULL AS has_output,
       coalesce(processed = 0, error_message IS NOT NULL) AS has_error
FROM jobs
