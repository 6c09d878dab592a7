WITH purchases AS (
    SELECT person_name, txn_month, amount,
           min(txn_month) OVER (PARTITION BY person_name) AS cohort_month
    FROM txns
    WHERE txn_status = 'Approved' AND txn_type = 'Purchase' AND person_name IS NOT NULL
      AND txn_month IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT person_name) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, txn_month) AS INTEGER) AS months_later,
       count(DISTINCT person_name) AS active_customers,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS spend, cohort_size,
       active_customers / cohort_size AS retained_share
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, txn_month, cohort_size
