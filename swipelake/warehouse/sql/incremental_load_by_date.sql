SELECT txn_date, count(*) FILTER (status = 'TRANSFORMED') AS initial_rows,
       count(*) FILTER (status = 'EXTRACTED') AS added_rows, count(DISTINCT job_id) AS job_count,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount
FROM txns JOIN job_ledger USING (job_id)
WHERE status IN ('TRANSFORMED', 'EXTRACTED')
GROUP BY ALL
