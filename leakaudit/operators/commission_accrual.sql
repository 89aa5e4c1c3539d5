WITH s_opps AS (
    SELECT opportunity_id, account_id, CASE WHEN lead_id = '' THEN NULL ELSE lead_id END AS lead_id, rep_id,
           created_date, close_date, stage, amount,
           CASE WHEN is_closed = 1 THEN TRUE WHEN is_closed = 0 THEN FALSE END AS is_closed,
           CASE WHEN is_won = 1 THEN TRUE WHEN is_won = 0 THEN FALSE END AS is_won
    FROM opportunities
),
s_contracts AS (
    SELECT contract_id, opportunity_id, account_id, CASE WHEN renewal_of = '' THEN NULL ELSE renewal_of END AS renewal_of,
           start_date, end_date, term_months, acv, status
    FROM contracts
)
SELECT 'CM-' || o.opportunity_id AS commission_id, o.opportunity_id, o.rep_id,
       (SELECT min(k.contract_id) FROM s_contracts k WHERE k.opportunity_id = o.opportunity_id AND k.renewal_of IS NULL) AS contract_id,
       CAST(round(o.amount * p.commission_rate, 2) AS DECIMAL(18,2)) AS commission_amount,
       CAST(o.close_date + INTERVAL 30 DAY AS DATE) AS paid_date
FROM s_opps o JOIN reps r ON r.rep_id = o.rep_id JOIN commission_plans p ON p.commission_plan_id = r.commission_plan_id
WHERE o.is_won
