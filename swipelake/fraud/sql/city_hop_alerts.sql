SELECT *, lag(city) OVER card AS previous_city,
       date_diff('second', lag(txn_time) OVER card, txn_time) AS gap_seconds
FROM (SELECT DISTINCT card_number, txn_time, city FROM txns)
WHERE card_number IS NOT NULL AND txn_time IS NOT NULL AND city IS NOT NULL
WINDOW card AS (PARTITION BY card_number ORDER BY txn_time, city)
QUALIFY previous_city <> city AND gap_seconds <= 1800
