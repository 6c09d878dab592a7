WITH months AS (
    SELECT monthname(make_date(2000, number, 1)) AS month_name FROM range(1, 13) t (number)
)
SELECT coalesce(month_name, 'unknown') AS billing_cycle, count(*) AS rows_before,
       count(*) FILTER (status = 'FAILED') AS rows_removed,
       count(*) FILTER (status IS DISTINCT FROM 'FAILED') AS rows_after,
       CAST(sum(amount) FILTER (status IS DISTINCT FROM 'FAILED') AS DECIMAL(22, 2)) AS amount_after
FROM txns LEFT JOIN job_ledger USING (job_id) LEFT JOIN months ON bill_cyc = month_name
GROUP BY ALL
