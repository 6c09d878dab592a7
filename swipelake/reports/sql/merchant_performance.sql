SELECT merch_name, merch_cat, total_txns, CAST(revenue AS DOUBLE) AS total_revenue,
       sign(paise) * ((2 * abs(paise) + amounts) // (2 * amounts)) / 100 AS avg_txn,
       ((200000 * approved + total_txns) // (2 * total_txns)) / 1000 AS approval_rate_pct
FROM (
    SELECT merch_name, merch_cat, count(*) AS total_txns, count(amount) AS amounts,
           sum(amount) AS revenue, CAST(sum(amount) * 100 AS HUGEINT) AS paise,
           count(*) FILTER (txn_status = 'Approved') AS approved
    FROM txns
    GROUP BY ALL
)
ORDER BY total_revenue DESC NULLS LAST
