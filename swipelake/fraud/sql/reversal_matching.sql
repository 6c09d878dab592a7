WITH reversals AS (
    SELECT card_number, merch_name, amount, txn_time AS reversal_time, count(*) AS copies
    FROM txns
    WHERE txn_status = 'Reversed' AND card_number IS NOT NULL AND merch_name IS NOT NULL
      AND amount IS NOT NULL AND txn_time IS NOT NULL
    GROUP BY ALL
), matched AS (
    SELECT r.*, max(a.txn_time) AS original_time
    FROM reversals r
    LEFT JOIN (SELECT * FROM txns WHERE txn_status = 'Approved') a
           ON a.card_number = r.card_number AND a.merch_name = r.merch_name AND a.amount = r.amount
          AND a.txn_time BETWEEN r.reversal_time - INTERVAL 720 HOUR AND r.reversal_time
    GROUP BY ALL
)
SELECT *, date_diff('second', original_time, reversal_time) AS lag_seconds FROM matched
