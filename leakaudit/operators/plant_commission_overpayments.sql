SELECT 'commission_overpayment' AS leak_type, 'potentially_recoverable_cash' AS impact_class, 'commission' AS entity_type,
       commission_id AS entity_id,
       CAST(CAST(CAST((CASE WHEN (CAST(commission_amount * 100 AS BIGINT) * (130 + (('0x' || substr(md5('overpay_size' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) % 51)) >= 0 THEN (2*(CAST(commission_amount * 100 AS BIGINT) * (130 + (('0x' || substr(md5('overpay_size' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) % 51)) + 100) // (2*100) ELSE -((2*(-(CAST(commission_amount * 100 AS BIGINT) * (130 + (('0x' || substr(md5('overpay_size' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) % 51))) + 100) // (2*100)) END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) - commission_amount AS DECIMAL(18,2)) AS euro_impact
FROM commissions WHERE (('0x' || substr(md5('overpay' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) < 300
