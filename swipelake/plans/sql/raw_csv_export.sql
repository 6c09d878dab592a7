SELECT job_id, count(*) AS row_count, count(amount) AS amount_count,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount,
       CAST(sum(coalesce(length(merch_name), 0)) AS BIGINT) AS merchant_chars
FROM txns
GROUP BY ALL
