SELECT 'attribution_gap' AS leak_type, 'revenue_at_risk' AS impact_class, 'opportunity' AS entity_type,
       opportunity_id AS entity_id, amount AS euro_impact
FROM opportunities WHERE is_won = 1 AND (('0x' || substr(md5('attribution' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) < 800
