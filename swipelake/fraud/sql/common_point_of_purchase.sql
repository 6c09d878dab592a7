WITH frauds AS (
    SELECT card_number, min(txn_date) AS fraud_date FROM fraud_reviews WHERE is_fraud GROUP BY ALL
)
SELECT merch_name, count(DISTINCT card_number) AS all_cards,
       count(DISTINCT card_number) FILTER (fraud_date - txn_date BETWEEN 1 AND 30) AS exposed_cards,
       exposed_cards / all_cards AS exposed_share
FROM txns LEFT JOIN frauds USING (card_number)
WHERE txn_status = 'Approved' AND card_number IS NOT NULL AND merch_name IS NOT NULL
  AND txn_time IS NOT NULL
GROUP BY merch_name
HAVING exposed_cards > 0
