WITH s_opps AS (
    SELECT opportunity_id, account_id, CASE WHEN lead_id = '' THEN NULL ELSE lead_id END AS lead_id, rep_id,
           created_date, close_date, stage, amount,
           CASE WHEN is_closed = 1 THEN TRUE WHEN is_closed = 0 THEN FALSE END AS is_closed,
           CASE WHEN is_won = 1 THEN TRUE WHEN is_won = 0 THEN FALSE END AS is_won
    FROM opportunities
)
SELECT opportunity_id, account_id, rep_id, lead_id, amount AS euro_impact,
       CASE WHEN lead_id IS NULL THEN 'closed_won_missing_lead_source' ELSE 'closed_won_dangling_lead_reference' END
           AS reason_code
FROM s_opps o
WHERE is_won AND (lead_id IS NULL OR NOT EXISTS (SELECT 1 FROM leads l WHERE l.lead_id = o.lead_id))
