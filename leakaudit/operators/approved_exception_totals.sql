WITH registers AS (
    SELECT 'commission_adjustments' AS register, count(*) AS n, sum(adjustment_amount) AS total FROM commission_adjustments
    UNION ALL
    SELECT 'billing_adjustments', count(*), sum(adjustment_amount) FROM billing_adjustments
)
SELECT register, CAST(n AS BIGINT) AS exception_count, CAST(total AS DECIMAL(18,2)) AS adjustment_amount FROM registers
UNION ALL
SELECT 'total', CAST(sum(n) AS BIGINT), CAST(sum(total) AS DECIMAL(18,2)) FROM registers
