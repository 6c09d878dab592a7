WITH declines AS (
    SELECT card_number, txn_date, count(*) AS decline_count
    FROM txns
    WHERE txn_status = 'Declined' AND card_number IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY ALL
), verdicts AS (
    SELECT card_number, txn_date, bool_or(is_fraud) AS is_fraud
    FROM fraud_reviews
    WHERE card_number IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY ALL
), card_days AS (
    SELECT coalesce(decline_count, 0) AS declined, is_fraud,
           unnest(range(0, 11)) AS threshold
    FROM declines FULL JOIN verdicts USING (card_number, txn_date)
), outcomes AS (
    SELECT threshold, count(*) FILTER (declined > threshold) AS alerts,
           count(*) FILTER (declined > threshold AND is_fraud) AS true_alerts,
           count(*) FILTER (declined > threshold AND NOT is_fraud) AS false_alerts,
           count(*) FILTER (declined <= threshold AND is_fraud) AS missed
    FROM range(0, 11) t (threshold) LEFT JOIN card_days USING (threshold)
    GROUP BY threshold
)
SELECT * REPLACE (CAST(threshold AS INTEGER) AS threshold),
       true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
       true_alerts / nullif(true_alerts + missed, 0) AS alert_recall
FROM outcomes
