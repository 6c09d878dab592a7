WITH months AS (
    SELECT city, txn_month, count(*) AS txn_count,
           sum(amount) FILTER (txn_type = 'Purchase' AND txn_status = 'Approved') AS bought,
           sum(amount) FILTER (txn_type = 'Refund' AND txn_status = 'Approved') AS refunded,
           sum(amount) FILTER (txn_type = 'Purchase' AND txn_status = 'Reversed') AS undone,
           sum(amount) FILTER (txn_type = 'Purchase' AND txn_status = 'Pending') AS awaited
    FROM txns
    GROUP BY ALL
)
SELECT city, txn_month, txn_count, CAST(coalesce(bought, 0) AS DECIMAL(22, 2)) AS purchases,
       CAST(coalesce(refunded, 0) AS DECIMAL(22, 2)) AS refunds,
       CAST(coalesce(undone, 0) AS DECIMAL(22, 2)) AS reversals,
       CAST(coalesce(awaited, 0) AS DECIMAL(22, 2)) AS pending,
       CAST(purchases - refunds - reversals AS DECIMAL(22, 2)) AS net_revenue
FROM months
