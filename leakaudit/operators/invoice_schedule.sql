WITH schedule AS (
    SELECT c.contract_id, c.account_id, c.status, c.acv, CAST(m AS DATE) AS period_month,
           CAST(CAST((CASE WHEN (CAST(c.acv * 100 AS BIGINT)) >= 0 THEN (2*(CAST(c.acv * 100 AS BIGINT)) + 12) // (2*12) ELSE -((2*(-(CAST(c.acv * 100 AS BIGINT))) + 12) // (2*12)) END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS expected_amount
    FROM contracts c,
         LATERAL unnest(generate_series(date_trunc('month', c.start_date), date_trunc('month', least(c.end_date, DATE '2026-05-31')),
                                        INTERVAL 1 MONTH)) AS g(m)
    WHERE date_trunc('month', c.start_date) <= date_trunc('month', least(c.end_date, DATE '2026-05-31'))
)
SELECT 'INV-' || contract_id || '-' || strftime(period_month, '%Y%m') AS invoice_id, contract_id, account_id,
       period_month AS invoice_date, period_month, expected_amount AS amount
FROM schedule
