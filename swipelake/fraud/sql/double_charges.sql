WITH charges AS (
    SELECT DISTINCT card_number, merch_name, amount, txn_time
    FROM txns
    WHERE txn_status = 'Approved' AND txn_type = 'Purchase'
)
SELECT card_number, merch_name, amount, c.txn_time, max(p.txn_time) AS previous_time,
       date_diff('second', max(p.txn_time), c.txn_time) AS gap_seconds
FROM charges c JOIN charges p USING (card_number, merch_name, amount)
WHERE p.txn_time < c.txn_time
GROUP BY card_number, merch_name, amount, c.txn_time
HAVING gap_seconds <= 300
