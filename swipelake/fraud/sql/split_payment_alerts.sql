SELECT card_number, merch_name, txn_date, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount, max(amount) AS largest_amount,
       min(txn_time) AS first_time, max(txn_time) AS last_time
FROM (
    SELECT DISTINCT card_number, merch_name, amount, txn_time, txn_date
    FROM txns
    WHERE txn_status = 'Approved' AND txn_type = 'Purchase' AND card_number IS NOT NULL
      AND merch_name IS NOT NULL AND txn_time IS NOT NULL AND amount > 0 AND round(amount) <= 50000
)
GROUP BY ALL
HAVING round(sum(amount)) > 50000
