SELECT card_number, txn_time, merch_name, amount, txn_status, job_id,
       count(DISTINCT job_id) OVER (PARTITION BY card_number, txn_time, merch_name, amount)
           AS deliveries
FROM txns LEFT JOIN job_ledger USING (job_id)
WHERE card_number IS NOT NULL AND txn_time IS NOT NULL AND merch_name IS NOT NULL
  AND amount IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY card_number, txn_time, merch_name, amount
    ORDER BY created_at DESC NULLS LAST, job_id DESC, txn_status = 'Pending' NULLS LAST,
             txn_status DESC
) = 1
