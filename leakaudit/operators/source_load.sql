SELECT 'commission_plans' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(0 AS BIGINT) AS rows_quarantined FROM commission_plans
UNION ALL
SELECT 'reps' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(0 AS BIGINT) AS rows_quarantined FROM reps
UNION ALL
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(0 AS BIGINT) AS rows_quarantined FROM accounts
UNION ALL
SELECT 'leads' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(0 AS BIGINT) AS rows_quarantined FROM leads
UNION ALL
SELECT 'opportunities' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(0 AS BIGINT) AS rows_quarantined FROM opportunities
UNION ALL
SELECT 'opportunity_stage_history' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(0 AS BIGINT) AS rows_quarantined FROM opportunity_stage_history
UNION ALL
SELECT 'contracts' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(0 AS BIGINT) AS rows_quarantined FROM contracts
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(0 AS BIGINT) AS rows_quarantined FROM invoices
UNION ALL
SELECT 'commissions' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(0 AS BIGINT) AS rows_quarantined FROM commissions
UNION ALL
SELECT 'commission_adjustments' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(0 AS BIGINT) AS rows_quarantined FROM commission_adjustments
UNION ALL
SELECT 'billing_adjustments' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(0 AS BIGINT) AS rows_quarantined FROM billing_adjustments
