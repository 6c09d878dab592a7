WITH used AS (
    SELECT job_id,
           unnest(['person_name', 'card_number', 'card_company', 'merch_name']) AS field_name,
           unnest([person_name, card_number, card_company, merch_name]) AS field_value
    FROM card_txns
), lines AS (
    SELECT 'person_name' AS field_name, line_text FROM person_lines
    UNION ALL SELECT 'card_number', line_text FROM card_lines
    UNION ALL SELECT 'card_company', line_text FROM company_lines
    UNION ALL SELECT 'merch_name', line_text FROM merchant_lines
), known AS (
    SELECT field_name, nullif(trim(line_text, E' \t\r\n'), '') AS field_value FROM lines
)
SELECT field_name, field_value, count(*) AS row_count, count(DISTINCT job_id) AS job_count
FROM used ANTI JOIN known USING (field_name, field_value)
WHERE field_value IS NOT NULL
GROUP BY ALL
