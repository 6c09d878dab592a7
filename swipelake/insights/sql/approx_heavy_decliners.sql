SELECT card_number, count(*) AS estimated_declines,
       CAST(sum(count(*)) OVER () AS BIGINT) AS all_declines
FROM card_txns
WHERE txn_status = 'Declined' AND card_number IS NOT NULL
GROUP BY card_number
QUALIFY estimated_declines * 1000 >= all_declines
