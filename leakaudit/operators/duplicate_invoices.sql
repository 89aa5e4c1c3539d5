WITH inv_distinct AS (
    SELECT DISTINCT invoice_id, contract_id, account_id, invoice_date, period_month, amount FROM invoices
),
inv_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id, period_month, amount
                                 ORDER BY invoice_id, invoice_date, account_id) AS rn
    FROM inv_distinct
)
SELECT invoice_id, contract_id, account_id, period_month, amount AS euro_impact,
       'duplicate_invoice_same_period_amount' AS reason_code
FROM inv_ranked WHERE rn > 1
