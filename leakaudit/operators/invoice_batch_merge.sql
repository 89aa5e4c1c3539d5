SELECT DISTINCT invoice_id, contract_id, account_id, invoice_date, period_month, amount FROM invoices
