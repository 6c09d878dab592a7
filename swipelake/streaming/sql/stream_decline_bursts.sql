WITH declines AS (
    SELECT card_number, txn_time, amount,
           lag(txn_time) OVER (PARTITION BY card_number ORDER BY txn_time) AS previous_time
    FROM txns
    WHERE txn_status = 'Declined' AND card_number IS NOT NULL AND txn_time IS NOT NULL
), assigned AS (
    SELECT *, max(if(txn_time <= previous_time + INTERVAL 1800 SECOND, NULL, txn_time))
              OVER (PARTITION BY card_number ORDER BY txn_time) AS first_time
    FROM declines
)
SELECT card_number, first_time, max(txn_time) AS last_time, count(*) AS decline_count,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS declined_amount
FROM assigned
GROUP BY ALL
HAVING count(*) > 3
