WITH s_contracts AS (
    SELECT contract_id, opportunity_id, account_id, CASE WHEN renewal_of = '' THEN NULL ELSE renewal_of END AS renewal_of,
           start_date, end_date, term_months, acv, status
    FROM contracts
),
originals AS (
    SELECT contract_id, account_id, acv, status, strftime(start_date, '%Y-%m') AS cohort_month
    FROM s_contracts WHERE renewal_of IS NULL
),
successors AS (
    SELECT renewal_of AS predecessor_id, acv AS successor_acv FROM s_contracts WHERE renewal_of IS NOT NULL
),
retained AS (
    SELECT o.cohort_month, o.contract_id, o.account_id, o.acv,
           CASE WHEN o.status = 'Churned' THEN 0
                WHEN o.status = 'Renewed' THEN coalesce(s.successor_acv, 0)
                ELSE o.acv END AS retained_acv
    FROM originals o
    LEFT JOIN successors s ON s.predecessor_id = o.contract_id AND o.status = 'Renewed'
    WHERE o.cohort_month <= '2025-05'
),
cohort AS (
    SELECT cohort_month, count(*) AS cohort_n, CAST(sum(acv) AS DECIMAL(18,2)) AS original_acv,
           CAST(sum(retained_acv) AS DECIMAL(18,2)) AS retained_acv
    FROM retained GROUP BY cohort_month
),
cohort_retention AS (
    SELECT cohort_month, cohort_n, original_acv, retained_acv,
           CAST(CASE WHEN original_acv <> 0 THEN (CASE WHEN (CAST(retained_acv * 100 AS HUGEINT) * 10000) >= 0 THEN (2*(CAST(retained_acv * 100 AS HUGEINT) * 10000) + CAST(original_acv * 100 AS HUGEINT)) // (2*CAST(original_acv * 100 AS HUGEINT)) ELSE -((2*(-(CAST(retained_acv * 100 AS HUGEINT) * 10000)) + CAST(original_acv * 100 AS HUGEINT)) // (2*CAST(original_acv * 100 AS HUGEINT))) END) / 10000.0 END AS DOUBLE) AS nrr
    FROM cohort
)
SELECT 'leak_summary' AS report_name, CAST(6 AS BIGINT) AS row_count
UNION ALL SELECT 'cohort_retention', CAST(count(*) AS BIGINT) FROM cohort_retention
