SELECT person_name, bill_cyc, txns_per_cycle, CAST(spend AS DOUBLE) AS spend_per_cycle,
       sign(paise) * ((2 * abs(paise) + amounts) // (2 * amounts)) / 100 AS avg_per_txn
FROM (
    SELECT person_name, bill_cyc, count(*) AS txns_per_cycle, count(amount) AS amounts,
           sum(amount) AS spend, CAST(sum(amount) * 100 AS HUGEINT) AS paise
    FROM txns
    GROUP BY ALL
)
WHERE txns_per_cycle > 50
