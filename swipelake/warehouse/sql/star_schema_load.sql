SELECT txn_month, card_company, merch_cat, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount,
       count(DISTINCT [card_number]) AS card_count, count(DISTINCT [merch_name]) AS merchant_count,
       count(DISTINCT [city]) AS city_count
FROM txns
GROUP BY ALL
