WITH current_stage AS (
    SELECT opportunity_id, stage, entered_at, CAST(date_diff('day', entered_at, DATE '2026-05-31') AS BIGINT) AS days_in_stage
    FROM (SELECT DISTINCT * FROM opportunity_stage_history WHERE exited_at IS NULL) h
)
SELECT * FROM current_stage
