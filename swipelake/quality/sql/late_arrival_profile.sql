WITH delays AS (
    SELECT CAST(CAST(created_at AS DATE) - txn_date AS INTEGER) AS days_late,
           count(*) AS row_count, count(DISTINCT job_id) AS job_count
    FROM txns LEFT JOIN job_ledger USING (job_id)
    GROUP BY ALL
)
SELECT *, (SELECT sum(row_count) FROM delays sooner WHERE sooner.days_late <= d.days_late)
          / (SELECT sum(row_count) FROM delays WHERE days_late IS NOT NULL) AS cumulative_share
FROM delays d
