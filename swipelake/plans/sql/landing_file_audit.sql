WITH files AS (
    SELECT file_path, count(*) AS line_count,
           nullif(regexp_extract(file_path, '/job_id=([^/]+)/[^/_.][^/]*\.csv$', 1), '') AS job_id,
           coalesce(string_split(max(line_text) FILTER (line_no = 1), ','), []) AS header,
           ['person_name', 'acct_num', 'card_company', 'card_number', 'txn_datetime', 'merch_name',
            'merch_cat', 'txn_amount', 'currency', 'pay_meth', 'city', 'txn_type', 'bill_cyc',
            'txn_status'] AS declared
    FROM landing_lines
    GROUP BY file_path
)
SELECT file_path, job_id, line_count,
       CASE WHEN job_id IS NULL THEN 'ignored'
            WHEN header = declared THEN 'accepted'
            WHEN len(header) = 14 AND list_has_all(header, declared) THEN 'reordered'
            ELSE 'mismatch' END AS verdict,
       CASE WHEN job_id IS NOT NULL THEN
           coalesce(array_to_string([x FOR x IN declared IF NOT list_contains(header, x)], ','), '')
       END AS missing_columns,
       CASE WHEN job_id IS NOT NULL THEN
           CAST(len([x FOR x IN header IF NOT list_contains(declared, x)]) AS INTEGER)
       END AS extra_count
FROM files
