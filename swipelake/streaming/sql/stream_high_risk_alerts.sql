SELECT job_id, card_number, txn_time, merch_name, merch_cat, city, amount,
       EXISTS (SELECT 1 FROM fraud_reviews r
               WHERE r.is_fraud AND r.card_number = t.card_number AND r.reviewed_at <= t.txn_time)
           AS known_fraud
FROM txns t
WHERE txn_status = 'Declined' AND merch_cat IN ('Travel', 'Dining') AND amount >= 50000.50
