WITH delivered AS (
    SELECT card_number, txn_time, merch_name, amount, txn_month, txn_status,
           floor(epoch(created_at)) AS delivered_at
    FROM txns LEFT JOIN job_ledger USING (job_id)
    WHERE card_number IS NOT NULL AND txn_time IS NOT NULL AND merch_name IS NOT NULL
      AND amount IS NOT NULL
), followed AS (
    SELECT p.txn_month, amount, min(f.delivered_at) - min(p.delivered_at) AS wait,
           CASE WHEN bool_or(f.txn_status = 'Approved') THEN 'approved'
                WHEN count(f.txn_status) > 0 THEN 'refused' ELSE 'open' END AS outcome
    FROM (FROM delivered WHERE txn_status = 'Pending') p
    LEFT JOIN (FROM delivered WHERE txn_status IN ('Approved', 'Declined', 'Reversed')) f
        USING (card_number, txn_time, merch_name, amount)
    GROUP BY card_number, txn_time, merch_name, amount, p.txn_month
)
SELECT txn_month, outcome, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount,
       avg(wait) FILTER (wait >= 0) / 3600 AS avg_wait_hours,
       max(wait) FILTER (wait >= 0) / 3600 AS max_wait_hours
FROM followed
GROUP BY ALL
