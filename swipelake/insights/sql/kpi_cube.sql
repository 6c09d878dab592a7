SELECT CAST(grouping(card_company, merch_cat, city, pay_meth) AS INTEGER) AS rolled_up,
       card_company, merch_cat, city, pay_meth, count(*) AS total_txns,
       count(*) FILTER (txn_status = 'Approved') AS approved_txns,
       count(*) FILTER (txn_status = 'Declined') AS declined_txns,
       CAST(coalesce(sum(amount) FILTER (txn_status = 'Approved'), 0) AS DECIMAL(22, 2))
           AS approved_amount,
       ((200000 * approved_txns + total_txns) // (2 * total_txns)) / 1000 AS approval_rate_pct
FROM txns
GROUP BY CUBE (card_company, merch_cat, city, pay_meth)
HAVING count(*) > 0
