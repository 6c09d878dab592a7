WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY card_number, txn_date, txn_status) AS on_card_day,
           count(*) OVER (PARTITION BY person_name, bill_cyc) AS in_cycle
    FROM txns
)
SELECT person_name, count(*) AS total_txns,
       CAST(coalesce(sum(amount) FILTER (txn_status = 'Approved'), 0) AS DECIMAL(22, 2))
           AS approved_spend,
       CAST(coalesce(sum(amount) FILTER (txn_status = 'Reversed'), 0) AS DECIMAL(22, 2))
           AS reversed_amount,
       count(*) FILTER (txn_status = 'Declined' AND merch_cat IN ('Travel', 'Dining')
                        AND amount >= 50000.50) AS high_risk_txns,
       count(DISTINCT CAST(txn_date AS VARCHAR) || card_number)
           FILTER (txn_status = 'Declined' AND on_card_day > 3) AS alert_days,
       count(DISTINCT [bill_cyc]) FILTER (in_cycle > 50) AS busy_cycles
FROM counted
WHERE person_name IS NOT NULL
GROUP BY ALL
