WITH s_opps AS (
    SELECT opportunity_id, account_id, CASE WHEN lead_id = '' THEN NULL ELSE lead_id END AS lead_id, rep_id,
           created_date, close_date, stage, amount,
           CASE WHEN is_closed = 1 THEN TRUE WHEN is_closed = 0 THEN FALSE END AS is_closed,
           CASE WHEN is_won = 1 THEN TRUE WHEN is_won = 0 THEN FALSE END AS is_won
    FROM opportunities
),
current_stage AS (
    SELECT opportunity_id, stage, entered_at, CAST(date_diff('day', entered_at, DATE '2026-05-31') AS BIGINT) AS days_in_stage
    FROM (SELECT DISTINCT * FROM opportunity_stage_history WHERE exited_at IS NULL) h
),
open_stages AS (
    SELECT cs.opportunity_id, cs.stage, cs.entered_at, cs.days_in_stage, o.account_id, o.rep_id, o.amount
    FROM current_stage cs JOIN s_opps o ON o.opportunity_id = cs.opportunity_id
    WHERE o.is_closed = FALSE AND cs.stage NOT IN ('Closed Won', 'Closed Lost')
)
SELECT stage, CAST(count(*) AS BIGINT) AS open_rows, CAST(sum(amount) AS DECIMAL(18,2)) AS open_amount,
       CAST(max(days_in_stage) AS BIGINT) AS max_days_in_stage,
       CAST(count(*) FILTER (WHERE days_in_stage > 100) AS BIGINT) AS stalled_rows
FROM open_stages GROUP BY stage
