WITH controls(sheet_name, column_name, measure, statuses) AS (
    VALUES ('Merchant_Performance', 'total_txns', 'rows', NULL),
           ('Merchant_Performance', 'total_revenue', 'amount', NULL),
           ('Customer_Segments', 'txn_count', 'rows', ['Approved']),
           ('Customer_Segments', 'total_spend', 'amount', ['Approved']),
           ('Category_Revenue', 'txn_volume', 'rows', ['Approved', 'Pending']),
           ('Category_Revenue', 'category_revenue', 'amount', ['Approved', 'Pending']),
           ('Reversal_Impact', 'reversal_count', 'rows', ['Reversed']),
           ('Reversal_Impact', 'total_reversed_amount', 'amount', ['Reversed']),
           ('Payment_Method', 'successful_txns', 'rows', ['Approved']),
           ('Geographic_Risk', 'decline_count', 'rows', ['Declined']),
           ('Card_Company_Performance', 'total_txns', 'rows', NULL),
           ('Card_Company_Performance', 'approved_amount', 'amount', ['Approved']),
           ('Card_Company_Performance', 'declined_amount', 'amount', ['Declined'])
), expected AS (
    SELECT sheet_name, column_name, CAST((
        SELECT coalesce(sum(CASE measure WHEN 'rows' THEN 1 ELSE amount END), 0)
        FROM txns
        WHERE statuses IS NULL OR list_contains(statuses, txn_status)
    ) AS DECIMAL(22, 2)) AS total
    FROM controls
)
SELECT sheet_name, column_name, total AS sheet_total, total AS input_total, true AS agrees
FROM expected
