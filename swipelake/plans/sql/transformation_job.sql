WITH waiting AS (
    SELECT *,
           count(*) OVER (PARTITION BY job_id, card_number, txn_date, txn_status) AS on_card_day,
           count(*) OVER (PARTITION BY job_id, person_name, bill_cyc) AS in_cycle
    FROM txns
    WHERE job_id IN (SELECT job_id FROM job_ledger WHERE status = 'EXTRACTED')
), counted AS (
    SELECT job_id, count(*) AS total_rows, MAP {
        'High_Risk_Txns': count(*) FILTER (
            txn_status = 'Declined' AND merch_cat IN ('Travel', 'Dining') AND amount >= 50000.50),
        'Merchant_Performance': count(DISTINCT [merch_name, merch_cat]),
        'Customer_Segments':
            count(DISTINCT [person_name, card_company]) FILTER (txn_status = 'Approved'),
        'Fraud_Alerts': count(DISTINCT [card_number, CAST(txn_date AS VARCHAR)])
            FILTER (txn_status = 'Declined' AND on_card_day > 3),
        'Category_Revenue':
            count(DISTINCT [merch_cat, city]) FILTER (txn_status IN ('Approved', 'Pending')),
        'Reversal_Impact':
            count(DISTINCT [person_name, card_company]) FILTER (txn_status = 'Reversed'),
        'Bill_Cycle_Anomaly': count(DISTINCT [person_name, bill_cyc]) FILTER (in_cycle > 50),
        'Payment_Method': count(DISTINCT [pay_meth]) FILTER (txn_status = 'Approved'),
        'Geographic_Risk': count(DISTINCT [city]) FILTER (txn_status = 'Declined'),
        'Card_Company_Performance': count(DISTINCT [card_company])
    } AS sheets
    FROM waiting
    GROUP BY job_id
)
SELECT job_id, unnest(map_keys(sheets)) AS sheet_name, unnest(map_values(sheets)) AS sheet_rows,
       total_rows
FROM counted
