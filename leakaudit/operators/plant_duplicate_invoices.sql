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
