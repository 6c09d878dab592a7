SELECT card_number, txn_date, txn_time, merch_name, city, txn_status, amount,
       count(*) FILTER (txn_status = 'Declined')
           OVER (PARTITION BY card_number, txn_date) AS decline_count,
       count(*) FILTER (txn_status = 'Declined')
           OVER (PARTITION BY card_number, txn_date ORDER BY txn_time) AS declines_so_far
FROM txns
WHERE card_number IS NOT NULL AND txn_time IS NOT NULL
QUALIFY decline_count > 3
