WITH movements AS (
    SELECT acct_num, txn_month AS statement_month, amount,
           txn_type IN ('Purchase', 'Withdrawal') AS is_debit
    FROM txns
    WHERE txn_status = 'Approved' AND txn_type IN ('Purchase', 'Withdrawal', 'Refund', 'Deposit')
      AND acct_num IS NOT NULL AND txn_time IS NOT NULL AND amount IS NOT NULL
), calendar AS (
    SELECT acct_num,
           CAST(unnest(generate_series(opened, closed, INTERVAL 1 MONTH)) AS DATE)
               AS statement_month
    FROM (SELECT acct_num, min(statement_month) AS opened, max(statement_month) AS closed
          FROM movements GROUP BY ALL)
), months AS (
    SELECT acct_num, statement_month, count(amount) AS txn_count,
           CAST(coalesce(sum(amount) FILTER (is_debit), 0) AS DECIMAL(22, 2)) AS debits,
           CAST(coalesce(sum(amount) FILTER (NOT is_debit), 0) AS DECIMAL(22, 2)) AS credits
    FROM calendar LEFT JOIN movements USING (acct_num, statement_month)
    GROUP BY ALL
), balanced AS (
    SELECT *, CAST(sum(debits - credits) OVER (PARTITION BY acct_num ORDER BY statement_month)
                   AS DECIMAL(22, 2)) AS closing_balance
    FROM months
)
SELECT acct_num, statement_month, txn_count,
       lag(closing_balance, 1, 0) OVER (PARTITION BY acct_num ORDER BY statement_month)
           AS opening_balance,
       debits, credits, closing_balance
FROM balanced
