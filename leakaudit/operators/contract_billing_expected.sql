WITH inv_distinct AS (
    SELECT DISTINCT invoice_id, contract_id, account_id, invoice_date, period_month, amount FROM invoices
),
inv_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id, period_month, amount
                                 ORDER BY invoice_id, invoice_date, account_id) AS rn
    FROM inv_distinct
),
inv_dedup AS (
    SELECT invoice_id, contract_id, account_id, invoice_date, period_month, amount FROM inv_ranked WHERE rn = 1
),
billed AS (
    SELECT contract_id, sum(amount) AS billed, max(period_month) AS last_month FROM inv_dedup GROUP BY contract_id
),
approved_billing AS (
    SELECT contract_id, sum(adjustment_amount) AS approved FROM billing_adjustments GROUP BY contract_id
),
contract_months AS (
    SELECT *, CAST(acv * 100 AS BIGINT) AS acv_cents, (12 * (year(least(end_date, DATE '2026-05-31')) - year(start_date)) + month(least(end_date, DATE '2026-05-31')) - month(start_date) + 1) AS months FROM contracts
),
cb AS (
    SELECT k.contract_id, k.account_id, k.status, k.start_date, k.end_date, k.acv,
           CAST(CAST((CASE WHEN (k.acv_cents) >= 0 THEN (2*(k.acv_cents) + 12) // (2*12) ELSE -((2*(-(k.acv_cents)) + 12) // (2*12)) END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS monthly_amount,
           CAST(k.months AS BIGINT) AS months_expected,
           CAST(CAST((CASE WHEN (k.acv_cents * k.months) >= 0 THEN (2*(k.acv_cents * k.months) + 12) // (2*12) ELSE -((2*(-(k.acv_cents * k.months)) + 12) // (2*12)) END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS amount_expected,
           CAST(coalesce(b.billed, 0) AS DECIMAL(18,2)) AS amount_billed,
           CAST(coalesce(a.approved, 0) AS DECIMAL(18,2)) AS approved_reduction,
           b.last_month AS last_invoice_month
    FROM contract_months k
    LEFT JOIN billed b ON b.contract_id = k.contract_id
    LEFT JOIN approved_billing a ON a.contract_id = k.contract_id
)
SELECT * FROM cb
