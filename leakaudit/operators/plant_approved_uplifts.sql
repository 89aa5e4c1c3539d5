SELECT 'CA-' || commission_id AS adjustment_id, commission_id,
       CASE (('0x' || substr(md5('uplift_size' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) % 3 WHEN 0 THEN 'accelerator' WHEN 1 THEN 'spiff' ELSE 'manager_override' END AS adjustment_type,
       CAST(CAST(CAST((CASE WHEN (CAST(commission_amount * 100 AS BIGINT) * (120 + (('0x' || substr(md5('uplift_size' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) % 41)) >= 0 THEN (2*(CAST(commission_amount * 100 AS BIGINT) * (120 + (('0x' || substr(md5('uplift_size' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) % 41)) + 100) // (2*100) ELSE -((2*(-(CAST(commission_amount * 100 AS BIGINT) * (120 + (('0x' || substr(md5('uplift_size' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) % 41))) + 100) // (2*100)) END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) - commission_amount AS DECIMAL(18,2)) AS adjustment_amount,
       'Planted Approval (Finance)' AS approved_by, paid_date AS approved_date
FROM commissions WHERE (('0x' || substr(md5('uplift' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) < 250 AND NOT ((('0x' || substr(md5('overpay' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) < 300)
