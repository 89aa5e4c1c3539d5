WITH s_opps AS (
    SELECT opportunity_id, account_id, CASE WHEN lead_id = '' THEN NULL ELSE lead_id END AS lead_id, rep_id,
           created_date, close_date, stage, amount,
           CASE WHEN is_closed = 1 THEN TRUE WHEN is_closed = 0 THEN FALSE END AS is_closed,
           CASE WHEN is_won = 1 THEN TRUE WHEN is_won = 0 THEN FALSE END AS is_won
    FROM opportunities
)
SELECT CASE WHEN l.lead_id IS NULL THEN 'unattributed' ELSE l.source END AS source,
       CAST(count(*) AS BIGINT) AS won_deals, CAST(sum(o.amount) AS DECIMAL(18,2)) AS won_amount
FROM s_opps o LEFT JOIN leads l ON l.lead_id = o.lead_id
WHERE o.is_won
GROUP BY 1
