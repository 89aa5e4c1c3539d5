WITH bills AS (
    SELECT contract_id, period_month, amount FROM invoices GROUP BY contract_id, period_month, amount
),
deals AS (
    SELECT opportunity_id FROM opportunities WHERE is_won = 1
    UNION SELECT opportunity_id FROM contracts
    UNION SELECT opportunity_id FROM commissions
)
SELECT d.opportunity_id,
       EXISTS (SELECT 1 FROM opportunities o WHERE o.opportunity_id = d.opportunity_id AND o.is_won = 1) AS is_won,
       (SELECT CAST(sum(amount) AS DECIMAL(18,2)) FROM opportunities o WHERE o.opportunity_id = d.opportunity_id AND o.is_won = 1) AS sold_amount,
       (SELECT count(*) FROM contracts c WHERE c.opportunity_id = d.opportunity_id AND coalesce(c.renewal_of, '') = '') AS contract_count,
       (SELECT CAST(sum(acv) AS DECIMAL(18,2)) FROM contracts c WHERE c.opportunity_id = d.opportunity_id AND coalesce(c.renewal_of, '') = '') AS contracted_acv,
       (SELECT count(*) FROM contracts c JOIN bills b USING (contract_id) WHERE c.opportunity_id = d.opportunity_id) AS invoice_count,
       (SELECT CAST(sum(b.amount) AS DECIMAL(18,2)) FROM contracts c JOIN bills b USING (contract_id) WHERE c.opportunity_id = d.opportunity_id) AS billed_amount,
       (SELECT count(*) FROM commissions m WHERE m.opportunity_id = d.opportunity_id) AS commission_count,
       (SELECT CAST(sum(commission_amount) AS DECIMAL(18,2)) FROM commissions m WHERE m.opportunity_id = d.opportunity_id) AS commission_paid
FROM deals d
