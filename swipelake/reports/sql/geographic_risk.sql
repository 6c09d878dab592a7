WITH cities AS (
    SELECT city, count(*) AS decline_count, count(amount) AS amounts,
           CAST(sum(amount) * 100 AS HUGEINT) AS paise
    FROM txns
    WHERE txn_status = 'Declined'
    GROUP BY ALL
)
SELECT city, decline_count, sign(paise) * mean_paise / 100 AS avg_declined_amount,
       CAST(sign(paise) * ((decline_count * mean_paise + 50000000) // 100000000) AS INTEGER)
           AS risk_score
FROM (SELECT *, (2 * abs(paise) + amounts) // (2 * amounts) AS mean_paise FROM cities)
