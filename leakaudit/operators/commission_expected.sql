WITH approved_commissions AS (
    SELECT commission_id, sum(adjustment_amount) AS approved FROM commission_adjustments GROUP BY commission_id
),
ce AS (
    SELECT c.commission_id, c.opportunity_id, c.rep_id, c.commission_amount AS commission_paid,
           o.amount AS opportunity_amount, p.commission_rate,
           CAST(round(o.amount * p.commission_rate, 2) AS DECIMAL(18,2)) AS commission_expected,
           CAST(coalesce(a.approved, 0) AS DECIMAL(18,2)) AS approved_adjustment,
           CAST(round(c.commission_amount - o.amount * p.commission_rate, 2) AS DECIMAL(18,2)) AS raw_variance,
           CAST(round(c.commission_amount - o.amount * p.commission_rate - coalesce(a.approved, 0), 2) AS DECIMAL(18,2))
               AS unexplained_variance
    FROM commissions c
    JOIN opportunities o ON o.opportunity_id = c.opportunity_id
    JOIN reps r ON r.rep_id = c.rep_id
    JOIN commission_plans p ON p.commission_plan_id = r.commission_plan_id
    LEFT JOIN approved_commissions a ON a.commission_id = c.commission_id
)
SELECT * FROM ce
