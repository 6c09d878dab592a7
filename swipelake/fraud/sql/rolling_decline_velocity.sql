WITH declines AS (
    SELECT card_number, txn_time, amount FROM txns WHERE txn_status = 'Declined'
)
SELECT m.card_number, m.txn_time, count(*) AS declines_24h,
       CAST(sum(d.amount) AS DECIMAL(22, 2)) AS amount_24h
FROM (SELECT DISTINCT card_number, txn_time FROM declines) m
JOIN declines d ON d.card_number = m.card_number AND d.txn_time <= m.txn_time
               AND d.txn_time > m.txn_time - INTERVAL 24 HOUR
GROUP BY ALL
HAVING count(*) > 3
