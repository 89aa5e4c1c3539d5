SELECT 'commission_plans' AS table_name, 'commission_plan_id' AS column_name, CAST(commission_plan_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM commission_plans WHERE commission_plan_id IS NOT NULL GROUP BY commission_plan_id HAVING count(*) > 1
UNION ALL
SELECT 'reps' AS table_name, 'rep_id' AS column_name, CAST(rep_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM reps WHERE rep_id IS NOT NULL GROUP BY rep_id HAVING count(*) > 1
UNION ALL
SELECT 'accounts' AS table_name, 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'leads' AS table_name, 'lead_id' AS column_name, CAST(lead_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM leads WHERE lead_id IS NOT NULL GROUP BY lead_id HAVING count(*) > 1
UNION ALL
SELECT 'opportunities' AS table_name, 'opportunity_id' AS column_name, CAST(opportunity_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM opportunities WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1
UNION ALL
SELECT 'opportunity_stage_history' AS table_name, 'history_id' AS column_name, CAST(history_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM opportunity_stage_history WHERE history_id IS NOT NULL GROUP BY history_id HAVING count(*) > 1
UNION ALL
SELECT 'contracts' AS table_name, 'contract_id' AS column_name, CAST(contract_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM contracts WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) > 1
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_id' AS column_name, CAST(invoice_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
UNION ALL
SELECT 'commissions' AS table_name, 'commission_id' AS column_name, CAST(commission_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM commissions WHERE commission_id IS NOT NULL GROUP BY commission_id HAVING count(*) > 1
UNION ALL
SELECT 'commission_adjustments' AS table_name, 'adjustment_id' AS column_name, CAST(adjustment_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM commission_adjustments WHERE adjustment_id IS NOT NULL GROUP BY adjustment_id HAVING count(*) > 1
UNION ALL
SELECT 'billing_adjustments' AS table_name, 'adjustment_id' AS column_name, CAST(adjustment_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM billing_adjustments WHERE adjustment_id IS NOT NULL GROUP BY adjustment_id HAVING count(*) > 1
