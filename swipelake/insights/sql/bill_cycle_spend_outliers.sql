WITH cycles AS (
    SELECT person_name, bill_cyc, count(*) AS txns_per_cycle,
           CAST(sum(amount) AS DECIMAL(22, 2)) AS spend_per_cycle
    FROM txns
    WHERE person_name IS NOT NULL AND amount IS NOT NULL
      AND bill_cyc IN (SELECT monthname(make_date(2000, number, 1)) FROM range(1, 13) t (number))
    GROUP BY ALL
), persons AS (
    SELECT person_name,
           list(spend_per_cycle ORDER BY spend_per_cycle)[(count(*) + 1) // 2] AS median_spend,
           CAST(count(*) AS INTEGER) AS cycle_count
    FROM cycles
    GROUP BY ALL
)
SELECT *
FROM cycles JOIN persons USING (person_name)
WHERE cycle_count >= 6 AND median_spend > 0 AND spend_per_cycle > 5 * median_spend
