SELECT person_name, card_company, CAST(sum(amount) AS DOUBLE) AS total_reversed_amount,
       count(*) AS reversal_count,
       CAST(CAST(sum(amount) * 100 AS HUGEINT) // 10000000 AS INTEGER) AS reversal_risk_score
FROM txns
WHERE txn_status = 'Reversed'
GROUP BY ALL
