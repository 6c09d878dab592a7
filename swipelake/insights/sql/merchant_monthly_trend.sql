WITH months AS (
    SELECT merch_name, txn_month, count(*) AS total_txns,
           CAST(sum(amount) AS DECIMAL(22, 2)) AS revenue
    FROM txns
    WHERE merch_name IS NOT NULL AND txn_time IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_revenue,
       CASE WHEN p.revenue > 0 THEN 100 * CAST(m.revenue - p.revenue AS DOUBLE) / p.revenue END
           AS growth_pct,
       (SELECT CAST(sum(y.revenue) AS DECIMAL(22, 2))
        FROM months y
        WHERE y.merch_name = m.merch_name AND year(y.txn_month) = year(m.txn_month)
          AND y.txn_month <= m.txn_month) AS year_to_date
FROM months m
LEFT JOIN months p ON p.merch_name = m.merch_name AND p.txn_month + INTERVAL 1 MONTH = m.txn_month
