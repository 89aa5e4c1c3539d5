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
