WITH gaps AS (
    SELECT * FROM opportunities o
    WHERE is_won = 1 AND (lead_id IS NULL OR lead_id = '' OR NOT EXISTS (SELECT 1 FROM leads l WHERE l.lead_id = o.lead_id))
),
free AS (
    SELECT * FROM leads l WHERE status = 'Converted' AND NOT EXISTS (SELECT 1 FROM opportunities o WHERE o.lead_id = l.lead_id)
),
counted AS (
    SELECT g.opportunity_id, g.amount, count(f.lead_id) AS candidate_count, CASE WHEN count(f.lead_id) = 1 THEN min(f.lead_id) END AS only_lead
    FROM gaps g LEFT JOIN free f ON f.account_id = g.account_id AND f.created_date <= g.created_date
    GROUP BY ALL
),
restored AS (SELECT only_lead FROM counted WHERE only_lead IS NOT NULL GROUP BY only_lead HAVING count(*) = 1)
SELECT c.opportunity_id, r.only_lead AS restored_lead_id, l.source, c.candidate_count, c.amount AS euro_impact
FROM counted c LEFT JOIN restored r ON r.only_lead = c.only_lead LEFT JOIN leads l ON l.lead_id = r.only_lead
