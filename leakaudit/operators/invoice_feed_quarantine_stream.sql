WITH routed AS (
    SELECT i.invoice_id, i.contract_id,
           EXISTS (SELECT 1 FROM contracts c WHERE c.contract_id = i.contract_id) AS known,
           row_number() OVER (PARTITION BY i.invoice_id, i.contract_id, i.account_id, i.invoice_date, i.period_month, i.amount) AS copy_no
    FROM invoices i
)
SELECT invoice_id, contract_id, CASE WHEN NOT known THEN 'unknown_contract' ELSE 'repeated_row' END AS reason
FROM routed WHERE NOT known OR copy_no > 1
