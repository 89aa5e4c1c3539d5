SELECT 'stalled_deal' AS leak_type, 'revenue_at_risk' AS impact_class, 'opportunity' AS entity_type,
       o.opportunity_id AS entity_id, o.amount AS euro_impact
FROM opportunities o
WHERE o.is_closed = 0 AND (('0x' || substr(md5('stall' || ':' || o.opportunity_id), 1, 8))::BIGINT % 10000) < 600
  AND EXISTS (SELECT 1 FROM opportunity_stage_history h WHERE h.opportunity_id = o.opportunity_id AND h.exited_at IS NULL)
