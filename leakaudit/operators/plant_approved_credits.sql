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
, cuts AS (
    SELECT contract_id, period_month, CAST(CAST((CASE WHEN (CAST(amount * 100 AS BIGINT) * (10 + ((('0x' || substr(md5('credit_size' || ':' || contract_id), 1, 8))::BIGINT % 10000) // 3) % 16)) >= 0 THEN (2*(CAST(amount * 100 AS BIGINT) * (10 + ((('0x' || substr(md5('credit_size' || ':' || contract_id), 1, 8))::BIGINT % 10000) // 3) % 16)) + 100) // (2*100) ELSE -((2*(-(CAST(amount * 100 AS BIGINT) * (10 + ((('0x' || substr(md5('credit_size' || ':' || contract_id), 1, 8))::BIGINT % 10000) // 3) % 16))) + 100) // (2*100)) END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS cut, (('0x' || substr(md5('credit_size' || ':' || contract_id), 1, 8))::BIGINT % 10000) AS size
    FROM positions WHERE (n_invoices >= 5 AND (('0x' || substr(md5('credit' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 300 AND NOT coalesce((status = 'Active' AND n_invoices >= 6 AND (('0x' || substr(md5('silent' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 500), FALSE) AND NOT coalesce((n_invoices >= 4 AND (('0x' || substr(md5('underbill' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 400 AND NOT coalesce((status = 'Active' AND n_invoices >= 6 AND (('0x' || substr(md5('silent' || ':' || contract_id), 1, 8))::BIGINT % 10000) < 500), FALSE)), FALSE)) AND from_end <= 2 + (('0x' || substr(md5('credit_size' || ':' || contract_id), 1, 8))::BIGINT % 10000) % 3
)
SELECT 'BA-' || contract_id AS adjustment_id, contract_id,
       CASE max(size) % 2 WHEN 0 THEN 'credit_note' ELSE 'approved_discount' END AS adjustment_type,
       CAST(sum(cut) AS DECIMAL(18,2)) AS adjustment_amount, 'Planted Approval (Finance)' AS approved_by,
       max(period_month) AS approved_date
FROM cuts GROUP BY contract_id
