SELECT 'commission_plans' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM commission_plans
UNION ALL
SELECT 'reps' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM reps
UNION ALL
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM accounts
UNION ALL
SELECT 'leads' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM leads
UNION ALL
SELECT 'opportunities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM opportunities
UNION ALL
SELECT 'opportunity_stage_history' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM opportunity_stage_history
UNION ALL
SELECT 'contracts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM contracts
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM invoices
UNION ALL
SELECT 'commissions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM commissions
UNION ALL
SELECT 'commission_adjustments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM commission_adjustments
UNION ALL
SELECT 'billing_adjustments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM billing_adjustments
