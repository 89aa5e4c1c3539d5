WITH s_commissions AS (
    SELECT commission_id, opportunity_id, rep_id, CASE WHEN contract_id = '' THEN NULL ELSE contract_id END AS contract_id,
           commission_amount, paid_date
    FROM commissions
)
SELECT * FROM s_commissions
