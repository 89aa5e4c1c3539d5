-- The canonical tables of a company's exports, as the start of a query over them.
WITH typed_deals AS (
    SELECT nullif(trim(deal_no, ' '), '') AS opportunity_id, nullif(trim(customer_no, ' '), '') AS account_id, nullif(trim(lead_ref, ' '), '') AS lead_id,
           nullif(trim(seller, ' '), '') AS rep_id, day_of(opened_on) AS created_date, day_of(closed_on) AS close_date, amount_of(deal_value) AS amount,
           CASE lower(trim(outcome, ' ')) WHEN 'won' THEN 1 WHEN 'lost' THEN 1 WHEN 'open' THEN 0 END AS is_closed,
           CASE lower(trim(outcome, ' ')) WHEN 'won' THEN 1 WHEN 'lost' THEN 0 WHEN 'open' THEN 0 END AS is_won,
           list_transform(coalesce(steps, []), lambda x: {'stage': nullif(trim(x.step, ' '), ''), 'entered_at': day_of(x.since), 'exited_at': day_of(x.until), 'bad_exit': day_of(x.until) IS NULL AND nullif(trim(x.until, ' '), '') IS NOT NULL}) AS steps,
           day_of(closed_on) IS NULL AND nullif(trim(closed_on, ' '), '') IS NOT NULL OR amount_of(deal_value) IS NULL AND nullif(trim(deal_value, ' '), '') IS NOT NULL AS unreadable
    FROM deal_export
),
good_deals AS (
    SELECT * FROM typed_deals
    WHERE opportunity_id IS NOT NULL AND account_id IS NOT NULL AND rep_id IS NOT NULL AND created_date IS NOT NULL AND is_closed IS NOT NULL AND NOT unreadable
      AND len(list_filter(steps, lambda x: x.stage IS NULL OR x.entered_at IS NULL OR x.bad_exit)) = 0
),
typed_contracts AS (
    SELECT nullif(trim(contract_no, ' '), '') AS contract_id, nullif(trim(deal_no, ' '), '') AS opportunity_id, nullif(trim(customer_no, ' '), '') AS account_id,
           nullif(trim(follows, ' '), '') AS renewal_of, day_of(valid_from) AS start_date, day_of(valid_to) AS end_date, TRY_CAST(months AS INTEGER) AS term_months,
           amount_of(yearly_value) AS acv, CASE lower(trim(state, ' ')) WHEN 'running' THEN 'Active' WHEN 'ended' THEN 'Churned' WHEN 'extended' THEN 'Renewed' END AS status,
           list_transform(coalesce(credits, []), lambda x: {'adjustment_amount': amount_of(x.amount), 'approved_date': day_of(x.approved_on)}) AS credits
    FROM contract_export
),
good_contracts AS (
    SELECT * FROM typed_contracts
    WHERE contract_id IS NOT NULL AND opportunity_id IS NOT NULL AND account_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
      AND term_months IS NOT NULL AND acv IS NOT NULL AND status IS NOT NULL
      AND len(list_filter(credits, lambda x: x.adjustment_amount IS NULL OR x.approved_date IS NULL)) = 0
),
typed_payouts AS (
    SELECT nullif(trim(payout_no, ' '), '') AS commission_id, nullif(trim(deal_no, ' '), '') AS opportunity_id, nullif(trim(seller, ' '), '') AS rep_id,
           nullif(trim(contract_no, ' '), '') AS contract_id, amount_of(paid_amount) AS commission_amount, day_of(paid_on) AS paid_date,
           list_transform(coalesce(approvals, []), lambda x: {'adjustment_amount': amount_of(x.amount), 'approved_date': day_of(x.approved_on)}) AS approvals
    FROM payout_export
),
good_payouts AS (
    SELECT * FROM typed_payouts
    WHERE commission_id IS NOT NULL AND opportunity_id IS NOT NULL AND rep_id IS NOT NULL AND commission_amount IS NOT NULL AND paid_date IS NOT NULL
      AND len(list_filter(approvals, lambda x: x.adjustment_amount IS NULL OR x.approved_date IS NULL)) = 0
),
opportunities AS (SELECT *, CAST(NULL AS VARCHAR) AS stage FROM good_deals),
opportunity_stage_history AS (
    SELECT opportunity_id || '-' || nth AS history_id, opportunity_id, steps[nth].stage AS stage, steps[nth].entered_at AS entered_at, steps[nth].exited_at AS exited_at
    FROM (SELECT *, unnest(range(1, len(steps) + 1)) AS nth FROM good_deals)
),
contracts AS (SELECT * FROM good_contracts),
billing_adjustments AS (SELECT contract_id, credit.adjustment_amount, credit.approved_date FROM (SELECT contract_id, unnest(credits) AS credit FROM good_contracts)),
commissions AS (SELECT * FROM good_payouts),
commission_adjustments AS (SELECT commission_id, approval.adjustment_amount, approval.approved_date FROM (SELECT commission_id, unnest(approvals) AS approval FROM good_payouts)),
