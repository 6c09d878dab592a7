WITH merchants AS (
    SELECT city, merch_cat, merch_name, CAST(sum(amount) AS DECIMAL(22, 2)) AS revenue,
           count(*) AS txn_volume
    FROM txns
    WHERE txn_status IN ('Approved', 'Pending') AND city IS NOT NULL AND merch_cat IS NOT NULL
      AND merch_name IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT city, merch_cat,
       CAST(row_number() OVER (PARTITION BY city, merch_cat ORDER BY revenue DESC, merch_name)
            AS INTEGER) AS merchant_rank,
       merch_name, revenue, txn_volume,
       CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY city, merch_cat), 0)
           AS revenue_share
FROM merchants
QUALIFY merchant_rank <= 3
