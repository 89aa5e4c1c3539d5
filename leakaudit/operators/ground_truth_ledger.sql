WITH planted AS (
SELECT * FROM (
SELECT 'commission_overpayment' AS leak_type, 'potentially_recoverable_cash' AS impact_class, 'commission' AS entity_type,
       commission_id AS entity_id,
       CAST(CAST(CAST((CASE WHEN (CAST(commission_amount * 100 AS BIGINT) * (130 + (('0x' || substr(md5('overpay_size' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) % 51)) >= 0 THEN (2*(CAST(commission_amount * 100 AS BIGINT) * (130 + (('0x' || substr(md5('overpay_size' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) % 51)) + 100) // (2*100) ELSE -((2*(-(CAST(commission_amount * 100 AS BIGINT) * (130 + (('0x' || substr(md5('overpay_size' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) % 51))) + 100) // (2*100)) END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) - commission_amount AS DECIMAL(18,2)) AS euro_impact
FROM commissions WHERE (('0x' || substr(md5('overpay' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) < 300
)
UNION ALL
SELECT * FROM (
SELECT 'attribution_gap' AS leak_type, 'revenue_at_risk' AS impact_class, 'opportunity' AS entity_type,
       opportunity_id AS entity_id, amount AS euro_impact
FROM opportunities WHERE is_won = 1 AND (('0x' || substr(md5('attribution' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) < 800
)
UNION ALL
SELECT * FROM (
SELECT 'stalled_deal' AS leak_type, 'revenue_at_risk' AS impact_class, 'opportunity' AS entity_type,
       o.opportunity_id AS entity_id, o.amount AS euro_impact
FROM opportunities o
WHERE o.is_closed = 0 AND (('0x' || substr(md5('stall' || ':' || o.opportunity_id), 1, 8))::BIGINT % 10000) < 600
  AND EXISTS (SELECT 1 FROM opportunity_stage_history h WHERE h.opportunity_id = o.opportunity_id AND h.exited_at IS NULL)
)
UNION ALL
SELECT * FROM (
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
positions AS (
    SELECT d.*, count(*) OVER (PARTITION BY d.contract_id) AS n_invoices,
           row_number() OVER (PARTITION BY d.contract_id ORDER BY d.period_month DESC, d.invoice_id DESC) AS from_end,
           c.status, c.acv
    FROM inv_dedup d LEFT JOIN contracts c ON c.contract_id = d.contract_id
)
SELECT 'silent_churn' AS leak_type, 'overstated_revenue' AS impact_class, 'contract' AS entity_type,
       contract_id AS entity_id, acv AS euro_impact
FROM positions WHERE from_end = 1 AND (status = 'Active' AND n_invoices >= 6 AND (('0x' || substr(md5('silent' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 500)
)
UNION ALL
SELECT * FROM (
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
positions AS (
    SELECT d.*, count(*) OVER (PARTITION BY d.contract_id) AS n_invoices,
           row_number() OVER (PARTITION BY d.contract_id ORDER BY d.period_month DESC, d.invoice_id DESC) AS from_end,
           c.status, c.acv
    FROM inv_dedup d LEFT JOIN contracts c ON c.contract_id = d.contract_id
)
SELECT 'under_billing' AS leak_type, 'potentially_recoverable_cash' AS impact_class, 'contract' AS entity_type,
       contract_id AS entity_id, amount AS euro_impact
FROM positions WHERE from_end = 1 AND (n_invoices >= 4 AND (('0x' || substr(md5('underbill' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 400 AND NOT coalesce((status = 'Active' AND n_invoices >= 6 AND (('0x' || substr(md5('silent' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 500), FALSE))
)
UNION ALL
SELECT * FROM (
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
positions AS (
    SELECT d.*, count(*) OVER (PARTITION BY d.contract_id) AS n_invoices,
           row_number() OVER (PARTITION BY d.contract_id ORDER BY d.period_month DESC, d.invoice_id DESC) AS from_end,
           c.status, c.acv
    FROM inv_dedup d LEFT JOIN contracts c ON c.contract_id = d.contract_id
),
removed AS (
    SELECT r.invoice_id FROM inv_ranked r JOIN positions p USING (contract_id, period_month, amount)
    WHERE ((status = 'Active' AND n_invoices >= 6 AND (('0x' || substr(md5('silent' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 500) AND from_end <= 3 + (('0x' || substr(md5('silent_size' || ':' || contract_id), 1, 8))::BIGINT % 10000) % 3) OR ((n_invoices >= 4 AND (('0x' || substr(md5('underbill' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 400 AND NOT coalesce((status = 'Active' AND n_invoices >= 6 AND (('0x' || substr(md5('silent' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 500), FALSE)) AND from_end = 1 AND rn = 1)
),
cut_rows AS (
    SELECT invoice_id, CAST(CAST((CASE WHEN (CAST(amount * 100 AS BIGINT) * (10 + ((('0x' || substr(md5('credit_size' || ':' || contract_id), 1, 8))::BIGINT % 10000) // 3) % 16)) >= 0 THEN (2*(CAST(amount * 100 AS BIGINT) * (10 + ((('0x' || substr(md5('credit_size' || ':' || contract_id), 1, 8))::BIGINT % 10000) // 3) % 16)) + 100) // (2*100) ELSE -((2*(-(CAST(amount * 100 AS BIGINT) * (10 + ((('0x' || substr(md5('credit_size' || ':' || contract_id), 1, 8))::BIGINT % 10000) // 3) % 16))) + 100) // (2*100)) END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS cut FROM positions
    WHERE (n_invoices >= 5 AND (('0x' || substr(md5('credit' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 300 AND NOT coalesce((status = 'Active' AND n_invoices >= 6 AND (('0x' || substr(md5('silent' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 500), FALSE) AND NOT coalesce((n_invoices >= 4 AND (('0x' || substr(md5('underbill' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 400 AND NOT coalesce((status = 'Active' AND n_invoices >= 6 AND (('0x' || substr(md5('silent' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 500), FALSE)), FALSE)) AND from_end <= 2 + (('0x' || substr(md5('credit_size' || ':' || contract_id), 1, 8))::BIGINT % 10000) % 3
),
after_changes AS (
    SELECT DISTINCT i.invoice_id, i.contract_id, i.account_id, i.invoice_date, i.period_month,
           CAST(i.amount - coalesce(k.cut, 0) AS DECIMAL(18,2)) AS amount
    FROM invoices i LEFT JOIN cut_rows k ON k.invoice_id = i.invoice_id
    WHERE i.invoice_id NOT IN (SELECT invoice_id FROM removed)
)
SELECT 'duplicate_revenue' AS leak_type, 'overstated_revenue' AS impact_class, 'invoice' AS entity_type,
       invoice_id || '-D' AS entity_id, amount AS euro_impact
FROM after_changes WHERE (('0x' || substr(md5('duplicate' || ':' || invoice_id), 1, 8))::BIGINT % 10000) < 200
)
UNION ALL
SELECT 'nrr_decay', 'revenue_at_risk', 'cohort', cohort_month, euro_impact FROM (
WITH s_contracts AS (
    SELECT contract_id, opportunity_id, account_id, CASE WHEN renewal_of = '' THEN NULL ELSE renewal_of END AS renewal_of,
           start_date, end_date, term_months, acv, status
    FROM contracts
),
originals AS (
    SELECT contract_id, account_id, acv, status, strftime(start_date, '%Y-%m') AS cohort_month
    FROM s_contracts WHERE renewal_of IS NULL
),
successors AS (
    SELECT renewal_of AS predecessor_id, acv AS successor_acv FROM s_contracts WHERE renewal_of IS NOT NULL
),
retained AS (
    SELECT o.cohort_month, o.contract_id, o.account_id, o.acv,
           CASE WHEN o.status = 'Churned' THEN 0
                WHEN o.status = 'Renewed' THEN coalesce(s.successor_acv, 0)
                ELSE o.acv END AS retained_acv
    FROM originals o
    LEFT JOIN successors s ON s.predecessor_id = o.contract_id AND o.status = 'Renewed'
    WHERE o.cohort_month <= '2025-05'
),
cohort AS (
    SELECT cohort_month, count(*) AS cohort_n, CAST(sum(acv) AS DECIMAL(18,2)) AS original_acv,
           CAST(sum(retained_acv) AS DECIMAL(18,2)) AS retained_acv
    FROM retained GROUP BY cohort_month
),
cohort_retention AS (
    SELECT cohort_month, cohort_n, original_acv, retained_acv,
           CAST(CASE WHEN original_acv <> 0 THEN (CASE WHEN (CAST(retained_acv * 100 AS HUGEINT) * 10000) >= 0 THEN (2*(CAST(retained_acv * 100 AS HUGEINT) * 10000) + CAST(original_acv * 100 AS HUGEINT)) // (2*CAST(original_acv * 100 AS HUGEINT)) ELSE -((2*(-(CAST(retained_acv * 100 AS HUGEINT) * 10000)) + CAST(original_acv * 100 AS HUGEINT)) // (2*CAST(original_acv * 100 AS HUGEINT))) END) / 10000.0 END AS DOUBLE) AS nrr
    FROM cohort
)
SELECT cohort_month, original_acv, retained_acv, nrr,
       CAST(original_acv - retained_acv AS DECIMAL(18,2)) AS euro_impact
FROM cohort_retention WHERE original_acv > 0 AND retained_acv < original_acv * 0.95
)
)
SELECT leak_type || ':' || entity_id AS leak_id, leak_type, impact_class, entity_type, entity_id,
       CAST(euro_impact AS DECIMAL(18,2)) AS euro_impact,
       'planted ' || leak_type || ' on ' || entity_type || ' ' || entity_id AS description
FROM planted
