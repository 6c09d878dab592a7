SELECT person_name, card_company, CAST(spend AS DOUBLE) AS total_spend, txn_count,
       sign(paise) * ((2 * abs(paise) + amounts) // (2 * amounts)) / 100 AS avg_ticket_size,
       CASE WHEN spend > 500000 THEN 'Premium'
            WHEN spend > 100000 THEN 'Regular'
            ELSE 'Low-Value' END AS customer_segment
FROM (
    SELECT person_name, card_company, count(*) AS txn_count, count(amount) AS amounts,
           sum(amount) AS spend, CAST(sum(amount) * 100 AS HUGEINT) AS paise
    FROM txns
    WHERE txn_status = 'Approved'
    GROUP BY ALL
)
