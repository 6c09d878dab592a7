WITH cells AS (
    SELECT job_id, unnest(['merch_cat', 'pay_meth', 'card_company', 'txn_status']) AS field_name,
           unnest([[merch_cat], [pay_meth], [card_company], [txn_status]]) AS boxed_value
    FROM card_txns
), jobs AS (
    SELECT job_id, field_name, count(*) AS row_count FROM cells GROUP BY ALL
), overall AS (
    SELECT field_name, boxed_value, count(*) / (SELECT count(*) FROM card_txns) AS usual_share
    FROM cells
    GROUP BY field_name, boxed_value
), own AS (
    SELECT job_id, field_name, boxed_value, count(*) AS uses FROM cells GROUP BY ALL
)
SELECT job_id, field_name, row_count,
       sum(abs(coalesce(uses, 0) / row_count - usual_share)) / 2 AS drift
FROM jobs JOIN overall USING (field_name) LEFT JOIN own USING (job_id, field_name, boxed_value)
GROUP BY ALL
