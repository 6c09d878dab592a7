WITH approved AS (
    SELECT pay_meth, count(*) AS successful_txns, sum(round(amount)) AS volume,
           count(amount) AS amounts, CAST(sum(amount) * 100 AS HUGEINT) AS paise
    FROM txns
    WHERE txn_status = 'Approved'
    GROUP BY ALL
), attempted AS (
    SELECT pay_meth, count(*) AS total_txns FROM txns GROUP BY ALL
)
SELECT pay_meth, successful_txns, CAST(volume AS DECIMAL(20, 0)) AS processed_volume,
       sign(paise) * ((2 * abs(paise) + amounts) // (2 * amounts)) / 100 AS avg_txn_size,
       total_txns,
       CAST(((20000 * successful_txns + total_txns) // (2 * total_txns)) * 0.01 AS DECIMAL(5, 2))
           AS success_rate
FROM approved LEFT JOIN attempted USING (pay_meth)
ORDER BY processed_volume DESC NULLS LAST
