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
)
SELECT r.root_contract_id AS contract_id, CAST(count(*) AS BIGINT) AS contracts_in_chain,
       CAST(sum(c.acv) AS DECIMAL(18,2)) AS chain_acv, max(c.end_date) AS last_end_date,
       bool_or(c.status = 'Active') AS any_active
FROM roots r JOIN contracts c ON c.contract_id = r.contract_id
WHERE NOT r.broken AND r.root_contract_id IS NOT NULL
GROUP BY r.root_contract_id
