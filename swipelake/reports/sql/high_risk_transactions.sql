SELECT person_name, acct_num, card_company, card_number, txn_time AS txn_datetime, merch_name,
       merch_cat, amount AS txn_amount, currency, pay_meth, city, txn_type, bill_cyc, txn_status
FROM txns
WHERE txn_status = 'Declined' AND merch_cat IN ('Travel', 'Dining') AND round(amount) > 50000
