SELECT * FROM (
SELECT 'commission_plans' AS table_name, 'commission_plan_id' AS column_name, CAST(count(*) FILTER (WHERE commission_plan_id IS NULL) AS BIGINT) AS null_rows FROM commission_plans
UNION ALL
SELECT 'reps' AS table_name, 'rep_id' AS column_name, CAST(count(*) FILTER (WHERE rep_id IS NULL) AS BIGINT) AS null_rows FROM reps
UNION ALL
SELECT 'accounts' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows FROM accounts
UNION ALL
SELECT 'leads' AS table_name, 'lead_id' AS column_name, CAST(count(*) FILTER (WHERE lead_id IS NULL) AS BIGINT) AS null_rows FROM leads
UNION ALL
SELECT 'opportunities' AS table_name, 'opportunity_id' AS column_name, CAST(count(*) FILTER (WHERE opportunity_id IS NULL) AS BIGINT) AS null_rows FROM opportunities
UNION ALL
SELECT 'opportunity_stage_history' AS table_name, 'history_id' AS column_name, CAST(count(*) FILTER (WHERE history_id IS NULL) AS BIGINT) AS null_rows FROM opportunity_stage_history
UNION ALL
SELECT 'contracts' AS table_name, 'contract_id' AS column_name, CAST(count(*) FILTER (WHERE contract_id IS NULL) AS BIGINT) AS null_rows FROM contracts
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_id' AS column_name, CAST(count(*) FILTER (WHERE invoice_id IS NULL) AS BIGINT) AS null_rows FROM invoices
UNION ALL
SELECT 'commissions' AS table_name, 'commission_id' AS column_name, CAST(count(*) FILTER (WHERE commission_id IS NULL) AS BIGINT) AS null_rows FROM commissions
UNION ALL
SELECT 'commission_adjustments' AS table_name, 'adjustment_id' AS column_name, CAST(count(*) FILTER (WHERE adjustment_id IS NULL) AS BIGINT) AS null_rows FROM commission_adjustments
UNION ALL
SELECT 'billing_adjustments' AS table_name, 'adjustment_id' AS column_name, CAST(count(*) FILTER (WHERE adjustment_id IS NULL) AS BIGINT) AS null_rows FROM billing_adjustments
) WHERE null_rows > 0
