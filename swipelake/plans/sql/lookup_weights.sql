WITH lines AS (
    SELECT 'person' AS list_name, line_text FROM person_lines
    UNION ALL SELECT 'card', line_text FROM card_lines
    UNION ALL SELECT 'company', line_text FROM company_lines
    UNION ALL SELECT 'merchant', line_text FROM merchant_lines
)
SELECT list_name, list_value, count(*) AS line_count,
       count(*) / sum(count(*)) OVER (PARTITION BY list_name) AS weight
FROM (SELECT list_name, trim(line_text, E' \t\r\n') AS list_value FROM lines)
WHERE list_value <> ''
GROUP BY list_name, list_value
