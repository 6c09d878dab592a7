SELECT txn_date, count(*) AS txn_count, count(*) FILTER (txn_status = 'Declined') AS decline_count,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount
FROM (SELECT DISTINCT * EXCLUDE (job_id) FROM txns)
GROUP BY ALL
