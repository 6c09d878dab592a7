WITH approvals AS (
    SELECT card_number, txn_time, CAST(sum(amount) AS DECIMAL(22, 2)) AS approved_amount,
           lag(txn_time) OVER (PARTITION BY card_number ORDER BY txn_time) AS previous_time
    FROM txns
    WHERE txn_status = 'Approved' AND txn_time IS NOT NULL
    GROUP BY card_number, txn_time
)
SELECT a.card_number, a.txn_time, count(*) AS prior_declines,
       min(d.txn_time) AS first_decline_time, a.approved_amount
FROM approvals a JOIN txns d USING (card_number)
WHERE d.txn_status = 'Declined' AND d.txn_time < a.txn_time
  AND d.txn_time >= a.txn_time - INTERVAL 3600 SECOND
  AND (a.previous_time IS NULL OR d.txn_time > a.previous_time)
GROUP BY ALL
HAVING count(*) > 3
