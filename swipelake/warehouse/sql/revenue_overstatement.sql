WITH classed AS (
    SELECT merch_cat, amount, txn_status,
           CASE WHEN card_number IS NULL OR txn_time IS NULL OR merch_name IS NULL THEN 'standing'
                WHEN txn_status = 'Pending'
                     AND bool_or(txn_status IN ('Approved', 'Declined', 'Reversed')) OVER (
                         PARTITION BY merch_cat, card_number, txn_time, merch_name, amount)
                THEN 'superseded'
                WHEN row_number() OVER (
                    PARTITION BY merch_cat, card_number, txn_time, merch_name, amount, txn_status
                ) > 1 THEN 'repeated'
                ELSE 'standing' END AS class
    FROM txns
)
SELECT merch_cat,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS reported_revenue,
       CAST(coalesce(sum(amount) FILTER (class = 'superseded'), 0) AS DECIMAL(22, 2)) AS superseded,
       CAST(coalesce(sum(amount) FILTER (class = 'repeated'), 0) AS DECIMAL(22, 2)) AS repeated,
       CAST(coalesce(sum(amount) FILTER (class = 'standing'), 0) AS DECIMAL(22, 2))
           AS standing_revenue,
       CAST(superseded + repeated AS DOUBLE) / nullif(reported_revenue, 0) AS overstated_share
FROM classed
WHERE txn_status IN ('Approved', 'Pending')
GROUP BY merch_cat
