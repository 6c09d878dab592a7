WITH attempts AS (
    SELECT card_number, merch_name, amount, txn_time, bool_or(txn_status = 'Approved') AS approved
    FROM txns
    WHERE txn_status IN ('Approved', 'Declined') AND card_number IS NOT NULL
      AND merch_name IS NOT NULL AND amount IS NOT NULL AND txn_time IS NOT NULL
    GROUP BY ALL
), declines AS (
    SELECT d.merch_name, d.amount, arg_min(r.approved, r.txn_time) AS retry_approved
    FROM attempts d LEFT JOIN attempts r
        ON r.card_number = d.card_number AND r.merch_name = d.merch_name AND r.amount = d.amount
       AND r.txn_time > d.txn_time AND r.txn_time <= d.txn_time + INTERVAL 15 MINUTES
    WHERE NOT d.approved
    GROUP BY d.card_number, d.merch_name, d.amount, d.txn_time
)
SELECT merch_name, count(*) AS declined_attempts,
       count(*) FILTER (retry_approved) AS recovered_sales,
       count(*) FILTER (retry_approved IS NULL) AS lost_sales,
       CAST(coalesce(sum(amount) FILTER (retry_approved), 0) AS DECIMAL(22, 2)) AS recovered_amount,
       CAST(coalesce(sum(amount) FILTER (retry_approved IS NULL), 0) AS DECIMAL(22, 2))
           AS lost_amount,
       recovered_sales / nullif(recovered_sales + lost_sales, 0) AS recovery_share
FROM declines
GROUP BY merch_name
