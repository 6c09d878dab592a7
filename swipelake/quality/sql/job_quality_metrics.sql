WITH flagged AS (
    SELECT job_id,
           [person_name, acct_num, card_company, card_number, txn_datetime, merch_name, merch_cat,
            txn_amount, currency, pay_meth, city, txn_type, bill_cyc, txn_status] AS fields,
           list_count(fields) < 14 AS incomplete,
           (txn_amount IS NOT NULL AND amount IS NULL)
               OR (txn_datetime IS NOT NULL AND txn_time IS NULL) AS unreadable,
           coalesce(txn_status NOT IN ('Approved', 'Declined', 'Pending', 'Reversed'), false)
               AS unknown_status
    FROM txns
)
SELECT job_id, count(*) AS row_count, count(*) FILTER (incomplete) AS incomplete_rows,
       count(*) FILTER (unreadable) AS unreadable_rows,
       count(*) FILTER (unknown_status) AS unknown_status_rows,
       count(*) FILTER (NOT (incomplete OR unreadable OR unknown_status)) AS clean_rows,
       count(*) - count(DISTINCT fields) AS repeated_rows,
       clean_rows * 10 >= row_count * 9 AS passed
FROM flagged
GROUP BY job_id
