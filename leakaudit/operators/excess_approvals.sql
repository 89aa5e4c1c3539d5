WITH approved_commissions AS (
    SELECT commission_id, sum(adjustment_amount) AS approved FROM commission_adjustments GROUP BY commission_id
),
ce AS (
    SELECT c.commission_id, c.opportunity_id, c.rep_id, c.commission_amount AS commission_paid,
           o.amount AS opportunity_amount, p.commission_rate,
           CAST(round(o.amount * p.commission_rate, 2) AS DECIMAL(18,2)) AS commission_expected,
           CAST(coalesce(a.approved, 0) AS DECIMAL(18,2)) AS approved_adjustment,
           CAST(round(c.commission_amount - o.amount * p.commission_rate, 2) AS DECIMAL(18,2)) AS raw_variance,
           CAST(round(c.commission_amount - o.amount * p.commission_rate - coalesce(a.approved, 0), 2) AS DECIMAL(18,2))
               AS unexplained_variance
    FROM commissions c
    JOIN opportunities o ON o.opportunity_id = c.opportunity_id
    JOIN reps r ON r.rep_id = c.rep_id
    JOIN commission_plans p ON p.commission_plan_id = r.commission_plan_id
    LEFT JOIN approved_commissions a ON a.commission_id = c.commission_id
),
inv_distinct AS (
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
, commission_side AS (
    SELECT a.commission_id AS entity_id, sum(a.adjustment_amount) AS approved_amount,
           greatest(coalesce(max(ce.raw_variance), 0), 0) AS explained_amount
    FROM commission_adjustments a LEFT JOIN ce ON ce.commission_id = a.commission_id
    GROUP BY a.commission_id
),
billing_side AS (
    SELECT a.contract_id AS entity_id, sum(a.adjustment_amount) AS approved_amount,
           greatest(coalesce(max(cb.amount_expected - cb.amount_billed), 0), 0) AS explained_amount
    FROM billing_adjustments a LEFT JOIN cb ON cb.contract_id = a.contract_id
    GROUP BY a.contract_id
)
SELECT 'commission_adjustments' AS register, entity_id, CAST(approved_amount AS DECIMAL(18,2)) AS approved_amount,
       CAST(explained_amount AS DECIMAL(18,2)) AS explained_amount,
       CAST(approved_amount - explained_amount AS DECIMAL(18,2)) AS excess_amount
FROM commission_side WHERE approved_amount - explained_amount > 1.00
UNION ALL
SELECT 'billing_adjustments', entity_id, CAST(approved_amount AS DECIMAL(18,2)), CAST(explained_amount AS DECIMAL(18,2)),
       CAST(approved_amount - explained_amount AS DECIMAL(18,2))
FROM billing_side WHERE approved_amount - explained_amount > 1.00
