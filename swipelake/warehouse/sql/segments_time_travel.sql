WITH spends AS (
    SELECT person_name, card_company,
           count(*) FILTER (created_at < TIMESTAMP '2025-07-01') AS old_rows,
           CAST(sum(amount) FILTER (created_at < TIMESTAMP '2025-07-01') AS DECIMAL(22, 2))
               AS old_spend,
           CAST(sum(amount) AS DECIMAL(22, 2)) AS new_spend
    FROM txns LEFT JOIN job_ledger USING (job_id)
    WHERE txn_status = 'Approved'
    GROUP BY ALL
)
SELECT person_name, card_company,
       CASE WHEN old_spend > 500000 THEN 'Premium'
            WHEN old_spend > 100000 THEN 'Regular'
            WHEN old_rows > 0 THEN 'Low-Value' END AS old_segment,
       old_spend,
       CASE WHEN new_spend > 500000 THEN 'Premium'
            WHEN new_spend > 100000 THEN 'Regular'
            ELSE 'Low-Value' END AS new_segment,
       new_spend
FROM spends
WHERE old_segment IS DISTINCT FROM new_segment
