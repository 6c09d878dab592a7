SELECT merch_cat, city, CAST(sum(amount) AS DOUBLE) AS category_revenue, count(*) AS txn_volume
FROM txns
WHERE txn_status IN ('Approved', 'Pending')
GROUP BY ALL
ORDER BY category_revenue DESC NULLS LAST
