WITH inv_distinct AS (
    SELECT DISTINCT invoice_id, contract_id, account_id, invoice_date, period_month, amount FROM invoices
),
inv_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id, period_month, amount
                                 ORDER BY invoice_id, invoice_date, account_id) AS rn
    FROM inv_distinct
)
SELECT period_month,
       CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS invoice_count,
       CAST(sum(amount) FILTER (WHERE rn = 1) AS DECIMAL(18,2)) AS billed_amount,
       CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS duplicate_count,
       CAST(sum(amount) FILTER (WHERE rn > 1) AS DECIMAL(18,2)) AS duplicate_amount
FROM inv_ranked GROUP BY period_month
