SELECT card_number, txn_date, count(*) AS decline_count
FROM txns
WHERE txn_status = 'Declined'
GROUP BY ALL
HAVING count(*) > 3
