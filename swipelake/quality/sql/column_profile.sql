WITH fields AS (
    SELECT unnest(['person_name', 'acct_num', 'card_company', 'card_number', 'txn_datetime',
                   'merch_name', 'merch_cat', 'txn_amount', 'currency', 'pay_meth', 'city',
                   'txn_type', 'bill_cyc', 'txn_status']) AS field_name
), counted AS (
    SELECT field_name, field_value, count(*) AS uses
    FROM (UNPIVOT card_txns ON COLUMNS(* EXCLUDE job_id) INTO NAME field_name VALUE field_value)
    WHERE field_value IS NOT NULL
    GROUP BY ALL
)
SELECT field_name,
       CAST((SELECT count(*) FROM card_txns) - coalesce(sum(uses), 0) AS BIGINT) AS null_count,
       count(field_value) AS distinct_count,
       CAST(min(length(field_value)) AS INTEGER) AS min_length,
       CAST(max(length(field_value)) AS INTEGER) AS max_length,
       first(field_value ORDER BY uses DESC, field_value) AS top_value,
       coalesce(max(uses), 0) AS top_count
FROM fields LEFT JOIN counted USING (field_name)
GROUP BY field_name
