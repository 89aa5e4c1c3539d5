WITH RECURSIVE walk(contract_id, current_id, depth, broken, done) AS (
    SELECT contract_id, contract_id, 0, FALSE, FALSE FROM contracts
    UNION ALL
    SELECT w.contract_id,
           CASE WHEN p.contract_id IS NULL THEN w.current_id ELSE p.contract_id END,
           CASE WHEN p.contract_id IS NULL THEN w.depth ELSE w.depth + 1 END,
           p.contract_id IS NULL,
           p.contract_id IS NULL
    FROM walk w
    JOIN contracts c ON c.contract_id = w.current_id
    LEFT JOIN contracts p ON p.contract_id = c.renewal_of
    WHERE NOT w.done AND coalesce(c.renewal_of, '') <> '' AND w.depth < (SELECT count(*) FROM contracts)
),
ends AS (
    SELECT w.contract_id, w.current_id, w.depth, w.broken
    FROM walk w JOIN contracts c ON c.contract_id = w.current_id
    WHERE w.done OR coalesce(c.renewal_of, '') = ''
),
roots AS (
    SELECT k.contract_id, e.current_id AS root_contract_id, CAST(e.depth AS INTEGER) AS depth, coalesce(e.broken, TRUE) AS broken
    FROM contracts k LEFT JOIN ends e ON e.contract_id = k.contract_id
),
months AS (
    SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2024-05-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(m)
),
relations AS (
    SELECT m.month, coalesce(r.root_contract_id, c.contract_id) AS relation,
           sum(acv) FILTER (WHERE start_date <= m.month - 1 AND m.month - 1 < end_date) AS o,
           sum(acv) FILTER (WHERE start_date <= last_day(m.month) AND last_day(m.month) < end_date) AS c
    FROM months m CROSS JOIN contracts c LEFT JOIN roots r ON r.contract_id = c.contract_id
    GROUP BY ALL
)
SELECT month,
       CAST(coalesce(sum(o), 0) AS DECIMAL(18,2)) AS opening_acv,
       CAST(coalesce(sum(c) FILTER (WHERE o IS NULL), 0) AS DECIMAL(18,2)) AS started_acv,
       CAST(coalesce(sum(c - o) FILTER (WHERE c > o), 0) AS DECIMAL(18,2)) AS expansion_acv,
       CAST(coalesce(sum(o - c) FILTER (WHERE c < o), 0) AS DECIMAL(18,2)) AS contraction_acv,
       CAST(coalesce(sum(o) FILTER (WHERE c IS NULL), 0) AS DECIMAL(18,2)) AS ended_acv,
       CAST(coalesce(sum(c), 0) AS DECIMAL(18,2)) AS closing_acv
FROM relations GROUP BY month
