WITH declines AS (
    SELECT * FROM txns WHERE txn_status = 'Declined'
)
SELECT card_number, txn_date, count(*) AS decline_count
FROM declines
WHERE txn_date + INTERVAL 48 HOUR <= (SELECT max(txn_time) FROM declines)
GROUP BY ALL
HAVING count(*) > 3
