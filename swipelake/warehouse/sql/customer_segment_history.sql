WITH months AS (
    SELECT DISTINCT person_name, card_company, txn_month,
           sum(amount) OVER (PARTITION BY person_name, card_company ORDER BY txn_month) AS spend
    FROM txns
    WHERE txn_status = 'Approved' AND txn_month IS NOT NULL
), graded AS (
    SELECT *, CASE WHEN spend > 500000 THEN 'Premium' WHEN spend > 100000 THEN 'Regular'
                   ELSE 'Low-Value' END AS segment
    FROM months
), compared AS (
    SELECT *, lag(segment) OVER (PARTITION BY person_name, card_company ORDER BY txn_month) AS was
    FROM graded
)
SELECT person_name, card_company, txn_month AS valid_from,
       lead(txn_month) OVER (PARTITION BY person_name, card_company ORDER BY txn_month) AS valid_to,
       segment, was AS previous_segment, CAST(spend AS DECIMAL(22, 2)) AS spend_so_far
FROM compared
WHERE segment IS DISTINCT FROM was
