WITH months AS (
    SELECT CAST(m AS DATE) AS month, CAST(last_day(m) AS DATE) AS month_end
    FROM unnest(generate_series(DATE '2024-05-01', DATE '2026-05-01', INTERVAL 1 MONTH)) g(m)
),
billed AS (SELECT DISTINCT contract_id, period_month FROM invoices)
SELECT m.month,
       CAST(count(c.contract_id) AS BIGINT) AS contracts_in_force,
       CAST(coalesce(sum(c.acv), 0) AS DECIMAL(18,2)) AS acv_in_force,
       CAST(coalesce(sum(c.acv) FILTER (WHERE b.contract_id IS NOT NULL), 0) AS DECIMAL(18,2)) AS billed_acv
FROM months m
LEFT JOIN contracts c ON c.start_date <= m.month_end AND m.month_end < c.end_date
LEFT JOIN billed b ON b.contract_id = c.contract_id AND b.period_month = m.month
GROUP BY m.month ORDER BY m.month
