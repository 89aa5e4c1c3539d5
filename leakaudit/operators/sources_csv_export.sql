SELECT 'commission_plans' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM commission_plans
UNION ALL
SELECT 'reps' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM reps
UNION ALL
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM accounts
UNION ALL
SELECT 'leads' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM leads
UNION ALL
SELECT 'opportunities' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM opportunities
UNION ALL
SELECT 'opportunity_stage_history' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM opportunity_stage_history
UNION ALL
SELECT 'contracts' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM contracts
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM invoices
UNION ALL
SELECT 'commissions' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM commissions
UNION ALL
SELECT 'commission_adjustments' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM commission_adjustments
UNION ALL
SELECT 'billing_adjustments' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM billing_adjustments
