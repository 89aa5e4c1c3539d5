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
),
catalog(leak_type, impact_class) AS (
    VALUES ('commission_overpayment', 'potentially_recoverable_cash'), ('under_billing', 'potentially_recoverable_cash'),
           ('silent_churn', 'overstated_revenue'), ('duplicate_revenue', 'overstated_revenue'),
           ('attribution_gap', 'revenue_at_risk'), ('stalled_deal', 'revenue_at_risk')
),
leak_summary AS (
    SELECT c.leak_type, c.impact_class, CAST(coalesce(t.n, 0) AS BIGINT) AS leak_count, CAST(t.total AS DECIMAL(18,2)) AS euro_impact
    FROM catalog c
    LEFT JOIN (SELECT leak_type, count(*) AS n, sum(euro_impact) AS total FROM findings GROUP BY leak_type) t
      ON t.leak_type = c.leak_type
),
rules(table_name, column_name, check_name, failures) AS (
SELECT 'commission_plans', 'commission_plan_id', 'unique', (SELECT count(*) FROM (SELECT commission_plan_id FROM commission_plans WHERE commission_plan_id IS NOT NULL GROUP BY commission_plan_id HAVING count(*) > 1))
UNION ALL
SELECT 'commission_plans', 'commission_plan_id', 'not_null', (SELECT count(*) FROM commission_plans WHERE commission_plan_id IS NULL)
UNION ALL
SELECT 'reps', 'rep_id', 'unique', (SELECT count(*) FROM (SELECT rep_id FROM reps WHERE rep_id IS NOT NULL GROUP BY rep_id HAVING count(*) > 1))
UNION ALL
SELECT 'reps', 'rep_id', 'not_null', (SELECT count(*) FROM reps WHERE rep_id IS NULL)
UNION ALL
SELECT 'accounts', 'account_id', 'unique', (SELECT count(*) FROM (SELECT account_id FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1))
UNION ALL
SELECT 'accounts', 'account_id', 'not_null', (SELECT count(*) FROM accounts WHERE account_id IS NULL)
UNION ALL
SELECT 'leads', 'lead_id', 'unique', (SELECT count(*) FROM (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL GROUP BY lead_id HAVING count(*) > 1))
UNION ALL
SELECT 'leads', 'lead_id', 'not_null', (SELECT count(*) FROM leads WHERE lead_id IS NULL)
UNION ALL
SELECT 'opportunities', 'opportunity_id', 'unique', (SELECT count(*) FROM (SELECT opportunity_id FROM opportunities WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1))
UNION ALL
SELECT 'opportunities', 'opportunity_id', 'not_null', (SELECT count(*) FROM opportunities WHERE opportunity_id IS NULL)
UNION ALL
SELECT 'opportunity_stage_history', 'history_id', 'unique', (SELECT count(*) FROM (SELECT history_id FROM opportunity_stage_history WHERE history_id IS NOT NULL GROUP BY history_id HAVING count(*) > 1))
UNION ALL
SELECT 'opportunity_stage_history', 'history_id', 'not_null', (SELECT count(*) FROM opportunity_stage_history WHERE history_id IS NULL)
UNION ALL
SELECT 'contracts', 'contract_id', 'unique', (SELECT count(*) FROM (SELECT contract_id FROM contracts WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) > 1))
UNION ALL
SELECT 'contracts', 'contract_id', 'not_null', (SELECT count(*) FROM contracts WHERE contract_id IS NULL)
UNION ALL
SELECT 'invoices', 'invoice_id', 'unique', (SELECT count(*) FROM (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1))
UNION ALL
SELECT 'invoices', 'invoice_id', 'not_null', (SELECT count(*) FROM invoices WHERE invoice_id IS NULL)
UNION ALL
SELECT 'commissions', 'commission_id', 'unique', (SELECT count(*) FROM (SELECT commission_id FROM commissions WHERE commission_id IS NOT NULL GROUP BY commission_id HAVING count(*) > 1))
UNION ALL
SELECT 'commissions', 'commission_id', 'not_null', (SELECT count(*) FROM commissions WHERE commission_id IS NULL)
UNION ALL
SELECT 'commission_adjustments', 'adjustment_id', 'unique', (SELECT count(*) FROM (SELECT adjustment_id FROM commission_adjustments WHERE adjustment_id IS NOT NULL GROUP BY adjustment_id HAVING count(*) > 1))
UNION ALL
SELECT 'commission_adjustments', 'adjustment_id', 'not_null', (SELECT count(*) FROM commission_adjustments WHERE adjustment_id IS NULL)
UNION ALL
SELECT 'billing_adjustments', 'adjustment_id', 'unique', (SELECT count(*) FROM (SELECT adjustment_id FROM billing_adjustments WHERE adjustment_id IS NOT NULL GROUP BY adjustment_id HAVING count(*) > 1))
UNION ALL
SELECT 'billing_adjustments', 'adjustment_id', 'not_null', (SELECT count(*) FROM billing_adjustments WHERE adjustment_id IS NULL)
UNION ALL
SELECT 'accounts', 'segment', 'accepted_values', (SELECT count(*) FROM accounts WHERE segment IS NOT NULL AND segment NOT IN ('SMB', 'Mid-Market', 'Enterprise'))
UNION ALL
SELECT 'leads', 'status', 'accepted_values', (SELECT count(*) FROM leads WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Open', 'Disqualified'))
UNION ALL
SELECT 'opportunities', 'stage', 'accepted_values', (SELECT count(*) FROM opportunities WHERE stage IS NOT NULL AND stage NOT IN ('Prospecting', 'Qualification', 'Proposal', 'Negotiation', 'Closed Won', 'Closed Lost'))
UNION ALL
SELECT 'contracts', 'status', 'accepted_values', (SELECT count(*) FROM contracts WHERE status IS NOT NULL AND status NOT IN ('Active', 'Churned', 'Renewed'))
UNION ALL
SELECT 'reps', 'commission_plan_id', 'relationships', (SELECT count(*) FROM reps x WHERE x.commission_plan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM commission_plans y WHERE y.commission_plan_id = x.commission_plan_id))
UNION ALL
SELECT 'opportunities', 'account_id', 'relationships', (SELECT count(*) FROM opportunities x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts y WHERE y.account_id = x.account_id))
UNION ALL
SELECT 'opportunities', 'rep_id', 'relationships', (SELECT count(*) FROM opportunities x WHERE x.rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reps y WHERE y.rep_id = x.rep_id))
UNION ALL
SELECT 'opportunity_stage_history', 'opportunity_id', 'relationships', (SELECT count(*) FROM opportunity_stage_history x WHERE x.opportunity_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM opportunities y WHERE y.opportunity_id = x.opportunity_id))
UNION ALL
SELECT 'contracts', 'opportunity_id', 'relationships', (SELECT count(*) FROM contracts x WHERE x.opportunity_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM opportunities y WHERE y.opportunity_id = x.opportunity_id))
UNION ALL
SELECT 'invoices', 'contract_id', 'relationships', (SELECT count(*) FROM invoices x WHERE x.contract_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contracts y WHERE y.contract_id = x.contract_id))
UNION ALL
SELECT 'commissions', 'opportunity_id', 'relationships', (SELECT count(*) FROM commissions x WHERE x.opportunity_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM opportunities y WHERE y.opportunity_id = x.opportunity_id))
UNION ALL
SELECT 'commission_adjustments', 'commission_id', 'relationships', (SELECT count(*) FROM commission_adjustments x WHERE x.commission_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM commissions y WHERE y.commission_id = x.commission_id))
UNION ALL
SELECT 'billing_adjustments', 'contract_id', 'relationships', (SELECT count(*) FROM billing_adjustments x WHERE x.contract_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contracts y WHERE y.contract_id = x.contract_id))
UNION ALL
SELECT 'commission_overpayments', 'commission_id', 'unique', (SELECT count(*) FROM (SELECT commission_id FROM d_commission_overpayments WHERE commission_id IS NOT NULL GROUP BY commission_id HAVING count(*) > 1))
UNION ALL
SELECT 'commission_overpayments', 'commission_id', 'not_null', (SELECT count(*) FROM d_commission_overpayments WHERE commission_id IS NULL)
UNION ALL
SELECT 'underbilled_contracts', 'contract_id', 'unique', (SELECT count(*) FROM (SELECT contract_id FROM d_underbilled_contracts WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) > 1))
UNION ALL
SELECT 'underbilled_contracts', 'contract_id', 'not_null', (SELECT count(*) FROM d_underbilled_contracts WHERE contract_id IS NULL)
UNION ALL
SELECT 'silent_churn', 'contract_id', 'unique', (SELECT count(*) FROM (SELECT contract_id FROM d_silent_churn WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) > 1))
UNION ALL
SELECT 'silent_churn', 'contract_id', 'not_null', (SELECT count(*) FROM d_silent_churn WHERE contract_id IS NULL)
UNION ALL
SELECT 'duplicate_invoices', 'invoice_id', 'unique', (SELECT count(*) FROM (SELECT invoice_id FROM d_duplicate_invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1))
UNION ALL
SELECT 'duplicate_invoices', 'invoice_id', 'not_null', (SELECT count(*) FROM d_duplicate_invoices WHERE invoice_id IS NULL)
UNION ALL
SELECT 'attribution_gaps', 'opportunity_id', 'unique', (SELECT count(*) FROM (SELECT opportunity_id FROM d_attribution_gaps WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1))
UNION ALL
SELECT 'attribution_gaps', 'opportunity_id', 'not_null', (SELECT count(*) FROM d_attribution_gaps WHERE opportunity_id IS NULL)
UNION ALL
SELECT 'stalled_deals', 'opportunity_id', 'unique', (SELECT count(*) FROM (SELECT opportunity_id FROM d_stalled_deals WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1))
UNION ALL
SELECT 'stalled_deals', 'opportunity_id', 'not_null', (SELECT count(*) FROM d_stalled_deals WHERE opportunity_id IS NULL)
UNION ALL
SELECT 'leak_summary', 'leak_type', 'unique', (SELECT count(*) FROM (SELECT leak_type FROM leak_summary WHERE leak_type IS NOT NULL GROUP BY leak_type HAVING count(*) > 1))
UNION ALL
SELECT 'leak_summary', 'leak_type', 'not_null', (SELECT count(*) FROM leak_summary WHERE leak_type IS NULL)
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures FROM rules
