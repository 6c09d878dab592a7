SELECT card_company, count(*) AS total_txns,
       CAST(sum(if(txn_status = 'Approved', amount, 0)) AS DOUBLE) AS approved_amount,
       CAST(sum(if(txn_status = 'Declined', amount, 0)) AS DOUBLE) AS declined_amount,
       ((200000 * count(*) FILTER (txn_status = 'Approved') + count(*)) // (2 * count(*))) / 1000
           AS approval_rate_pct
FROM txns
GROUP BY ALL
ORDER BY approved_amount DESC NULLS LAST
