SELECT sheet_no, sheet_name, sheet_rows, (SELECT count(*) FROM txns) AS total_rows
FROM (VALUES
    (1, 'High_Risk_Txns',
     (SELECT count(*) FROM txns
      WHERE txn_status = 'Declined' AND merch_cat IN ('Travel', 'Dining') AND amount >= 50000.50)),
    (2, 'Merchant_Performance', (SELECT count(DISTINCT [merch_name, merch_cat]) FROM txns)),
    (3, 'Customer_Segments',
     (SELECT count(DISTINCT [person_name, card_company]) FROM txns WHERE txn_status = 'Approved')),
    (4, 'Fraud_Alerts',
     (SELECT count(*) FROM (SELECT 1 FROM txns WHERE txn_status = 'Declined'
                            GROUP BY card_number, txn_date HAVING count(*) > 3))),
    (5, 'Category_Revenue',
     (SELECT count(DISTINCT [merch_cat, city]) FROM txns
      WHERE txn_status IN ('Approved', 'Pending'))),
    (6, 'Reversal_Impact',
     (SELECT count(DISTINCT [person_name, card_company]) FROM txns WHERE txn_status = 'Reversed')),
    (7, 'Bill_Cycle_Anomaly',
     (SELECT count(*)
      FROM (SELECT 1 FROM txns GROUP BY person_name, bill_cyc HAVING count(*) > 50))),
    (8, 'Payment_Method',
     (SELECT count(DISTINCT [pay_meth]) FROM txns WHERE txn_status = 'Approved')),
    (9, 'Geographic_Risk', (SELECT count(DISTINCT [city]) FROM txns WHERE txn_status = 'Declined')),
    (10, 'Card_Company_Performance', (SELECT count(DISTINCT [card_company]) FROM txns))
) AS sheets (sheet_no, sheet_name, sheet_rows)
