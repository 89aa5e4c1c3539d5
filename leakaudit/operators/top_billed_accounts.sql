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
)
SELECT account_id, CAST(sum(amount) AS DECIMAL(18,2)) AS billed_amount
FROM inv_dedup GROUP BY account_id ORDER BY billed_amount DESC, account_id LIMIT 20
