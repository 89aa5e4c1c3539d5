SELECT h.stage, CAST(count(*) AS BIGINT) AS deals_entered,
       CAST(count(*) FILTER (WHERE o.is_won = 1) AS BIGINT) AS deals_won
FROM (SELECT DISTINCT opportunity_id, stage FROM opportunity_stage_history) h
LEFT JOIN opportunities o ON o.opportunity_id = h.opportunity_id
GROUP BY h.stage
