WITH dates AS (
    SELECT DISTINCT card_number, merch_name, amount, txn_date
    FROM txns
    WHERE txn_status = 'Approved' AND txn_type = 'Purchase' AND card_number IS NOT NULL
      AND merch_name IS NOT NULL AND amount IS NOT NULL AND txn_time IS NOT NULL
), gaps AS (
    SELECT *, txn_date - lag(txn_date)
              OVER (PARTITION BY card_number, merch_name, amount ORDER BY txn_date) AS gap
    FROM dates
), series AS (
    SELECT *, max(CASE WHEN gap BETWEEN 27 AND 33 THEN NULL ELSE txn_date END)
              OVER (PARTITION BY card_number, merch_name, amount ORDER BY txn_date) AS first_date
    FROM gaps
)
SELECT card_number, merch_name, amount, first_date, max(txn_date) AS last_date, count(*) AS payments
FROM series
GROUP BY ALL
HAVING count(*) >= 3
