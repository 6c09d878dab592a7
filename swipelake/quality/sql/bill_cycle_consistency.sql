WITH months AS (
    SELECT number, monthname(make_date(2000, number, 1)) AS bill_cyc FROM range(1, 13) t (number)
)
SELECT txn_month, CAST((number - month(txn_month) + 12) % 12 AS INTEGER) AS months_ahead,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount
FROM txns LEFT JOIN months USING (bill_cyc)
GROUP BY ALL
