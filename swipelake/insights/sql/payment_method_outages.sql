WITH days AS (
    SELECT pay_meth, txn_date, count(*) AS total_txns,
           count(*) FILTER (txn_status = 'Declined') AS declines
    FROM txns
    WHERE pay_meth IS NOT NULL AND txn_time IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, CAST(coalesce(sum(b.total_txns), 0) AS BIGINT) AS baseline_txns,
           CAST(coalesce(sum(b.declines), 0) AS BIGINT) AS baseline_declines
    FROM days d
    LEFT JOIN days b ON b.pay_meth = d.pay_meth AND d.txn_date - b.txn_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, declines > 3 AND baseline_txns > 0
          AND declines * baseline_txns > 2 * baseline_declines * total_txns AS is_outage
FROM compared
