SELECT 'reps' AS child_table, 'commission_plan_id' AS child_column, CAST(x.commission_plan_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM reps x WHERE x.commission_plan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM commission_plans y WHERE y.commission_plan_id = x.commission_plan_id) GROUP BY x.commission_plan_id
UNION ALL
SELECT 'opportunities' AS child_table, 'account_id' AS child_column, CAST(x.account_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM opportunities x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts y WHERE y.account_id = x.account_id) GROUP BY x.account_id
UNION ALL
SELECT 'opportunities' AS child_table, 'rep_id' AS child_column, CAST(x.rep_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM opportunities x WHERE x.rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reps y WHERE y.rep_id = x.rep_id) GROUP BY x.rep_id
UNION ALL
SELECT 'opportunity_stage_history' AS child_table, 'opportunity_id' AS child_column, CAST(x.opportunity_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM opportunity_stage_history x WHERE x.opportunity_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM opportunities y WHERE y.opportunity_id = x.opportunity_id) GROUP BY x.opportunity_id
UNION ALL
SELECT 'contracts' AS child_table, 'opportunity_id' AS child_column, CAST(x.opportunity_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM contracts x WHERE x.opportunity_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM opportunities y WHERE y.opportunity_id = x.opportunity_id) GROUP BY x.opportunity_id
UNION ALL
SELECT 'invoices' AS child_table, 'contract_id' AS child_column, CAST(x.contract_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM invoices x WHERE x.contract_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contracts y WHERE y.contract_id = x.contract_id) GROUP BY x.contract_id
UNION ALL
SELECT 'commissions' AS child_table, 'opportunity_id' AS child_column, CAST(x.opportunity_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM commissions x WHERE x.opportunity_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM opportunities y WHERE y.opportunity_id = x.opportunity_id) GROUP BY x.opportunity_id
UNION ALL
SELECT 'commission_adjustments' AS child_table, 'commission_id' AS child_column, CAST(x.commission_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM commission_adjustments x WHERE x.commission_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM commissions y WHERE y.commission_id = x.commission_id) GROUP BY x.commission_id
UNION ALL
SELECT 'billing_adjustments' AS child_table, 'contract_id' AS child_column, CAST(x.contract_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM billing_adjustments x WHERE x.contract_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contracts y WHERE y.contract_id = x.contract_id) GROUP BY x.contract_id
