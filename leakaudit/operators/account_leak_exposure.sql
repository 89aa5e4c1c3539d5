WITH inv_distinct AS (
    SELECT DISTINCT invoice_id, contract_id, account_id, invoice_date, period_month, amount FROM invoices
),
inv_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id, period_month, amount
                                 ORDER BY invoice_id, invoice_date, account_id) AS rn
    FROM inv_distinct
),
approved_commissions AS (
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
),
s_opps AS (
    SELECT opportunity_id, account_id, CASE WHEN lead_id = '' THEN NULL ELSE lead_id END AS lead_id, rep_id,
           created_date, close_date, stage, amount,
           CASE WHEN is_closed = 1 THEN TRUE WHEN is_closed = 0 THEN FALSE END AS is_closed,
           CASE WHEN is_won = 1 THEN TRUE WHEN is_won = 0 THEN FALSE END AS is_won
    FROM opportunities
),
current_stage AS (
    SELECT opportunity_id, stage, entered_at, CAST(date_diff('day', entered_at, DATE '2026-05-31') AS BIGINT) AS days_in_stage
    FROM (SELECT DISTINCT * FROM opportunity_stage_history WHERE exited_at IS NULL) h
),
open_stages AS (
    SELECT cs.opportunity_id, cs.stage, cs.entered_at, cs.days_in_stage, o.account_id, o.rep_id, o.amount
    FROM current_stage cs JOIN s_opps o ON o.opportunity_id = cs.opportunity_id
    WHERE o.is_closed = FALSE AND cs.stage NOT IN ('Closed Won', 'Closed Lost')
),
d_commission_overpayments AS (
SELECT commission_id, opportunity_id, rep_id, commission_paid, commission_expected, approved_adjustment,
       unexplained_variance AS euro_impact, 'paid_above_plan_rate_unapproved' AS reason_code
FROM ce WHERE unexplained_variance > 1.00
),
d_underbilled_contracts AS (
SELECT contract_id, account_id, amount_expected, amount_billed, approved_reduction,
       CAST(amount_expected - amount_billed - approved_reduction AS DECIMAL(18,2)) AS euro_impact,
       last_invoice_month, 'contract_invoice_amount_mismatch' AS reason_code
FROM cb WHERE amount_expected - amount_billed - approved_reduction > 1.00 AND NOT (status = 'Active' AND end_date > DATE '2026-05-31' AND last_invoice_month < DATE '2026-03-02')
),
d_silent_churn AS (
SELECT contract_id, account_id, status, acv AS euro_impact, last_invoice_month,
       'active_contract_no_invoice_90d' AS reason_code
FROM cb WHERE (status = 'Active' AND end_date > DATE '2026-05-31' AND last_invoice_month < DATE '2026-03-02')
),
d_duplicate_invoices AS (
SELECT invoice_id, contract_id, account_id, period_month, amount AS euro_impact,
       'duplicate_invoice_same_period_amount' AS reason_code
FROM inv_ranked WHERE rn > 1
),
d_attribution_gaps AS (
SELECT opportunity_id, account_id, rep_id, lead_id, amount AS euro_impact,
       CASE WHEN lead_id IS NULL THEN 'closed_won_missing_lead_source' ELSE 'closed_won_dangling_lead_reference' END
           AS reason_code
FROM s_opps o
WHERE is_won AND (lead_id IS NULL OR NOT EXISTS (SELECT 1 FROM leads l WHERE l.lead_id = o.lead_id))
),
d_stalled_deals AS (
SELECT opportunity_id, account_id, rep_id, stage, days_in_stage, amount AS euro_impact,
       'stage_age_above_threshold' AS reason_code
FROM open_stages WHERE days_in_stage > 100
),
findings AS (
    SELECT 'commission_overpayment' AS leak_type, 'potentially_recoverable_cash' AS impact_class, 'commission' AS entity_type,
           commission_id AS entity_id, euro_impact, reason_code FROM d_commission_overpayments
    UNION ALL SELECT 'under_billing', 'potentially_recoverable_cash', 'contract', contract_id, euro_impact, reason_code
    FROM d_underbilled_contracts
    UNION ALL SELECT 'silent_churn', 'overstated_revenue', 'contract', contract_id, euro_impact, reason_code FROM d_silent_churn
    UNION ALL SELECT 'duplicate_revenue', 'overstated_revenue', 'invoice', invoice_id, euro_impact, reason_code
    FROM d_duplicate_invoices
    UNION ALL SELECT 'attribution_gap', 'revenue_at_risk', 'opportunity', opportunity_id, euro_impact, reason_code
    FROM d_attribution_gaps
    UNION ALL SELECT 'stalled_deal', 'revenue_at_risk', 'opportunity', opportunity_id, euro_impact, reason_code
    FROM d_stalled_deals
)
, assigned AS (
    SELECT o.account_id, 'potentially_recoverable_cash' AS impact_class, d.euro_impact
    FROM d_commission_overpayments d JOIN opportunities o ON o.opportunity_id = d.opportunity_id
    UNION ALL SELECT account_id, 'potentially_recoverable_cash', euro_impact FROM d_underbilled_contracts
    UNION ALL SELECT account_id, 'overstated_revenue', euro_impact FROM d_silent_churn
    UNION ALL SELECT account_id, 'overstated_revenue', euro_impact FROM d_duplicate_invoices
    UNION ALL SELECT account_id, 'revenue_at_risk', euro_impact FROM d_attribution_gaps
    UNION ALL SELECT account_id, 'revenue_at_risk', euro_impact FROM d_stalled_deals
)
SELECT account_id, CAST(count(*) AS BIGINT) AS leak_count,
       CAST(coalesce(sum(euro_impact) FILTER (WHERE impact_class = 'potentially_recoverable_cash'), 0) AS DECIMAL(18,2)) AS recoverable_cash,
       CAST(coalesce(sum(euro_impact) FILTER (WHERE impact_class = 'overstated_revenue'), 0) AS DECIMAL(18,2)) AS overstated_revenue,
       CAST(coalesce(sum(euro_impact) FILTER (WHERE impact_class = 'revenue_at_risk'), 0) AS DECIMAL(18,2)) AS revenue_at_risk
FROM assigned GROUP BY account_id
