SELECT job_id, person_name, acct_num, card_company, card_number, txn_time AS txn_datetime,
       merch_name, merch_cat, amount AS txn_amount, currency, pay_meth, city, txn_type, bill_cyc,
       txn_status, txn_date,
       txns.txn_amount IS NOT NULL AND amount IS NULL AS amount_bad,
       txns.txn_datetime IS NOT NULL AND txn_time IS NULL AS time_bad
FROM txns
