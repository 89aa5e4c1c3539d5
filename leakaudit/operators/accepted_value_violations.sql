SELECT 'accounts' AS table_name, 'segment' AS column_name, CAST(segment AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS row_count
FROM accounts WHERE segment IS NOT NULL AND segment NOT IN ('SMB', 'Mid-Market', 'Enterprise') GROUP BY segment
UNION ALL
SELECT 'leads' AS table_name, 'status' AS column_name, CAST(status AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS row_count
FROM leads WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Open', 'Disqualified') GROUP BY status
UNION ALL
SELECT 'opportunities' AS table_name, 'stage' AS column_name, CAST(stage AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS row_count
FROM opportunities WHERE stage IS NOT NULL AND stage NOT IN ('Prospecting', 'Qualification', 'Proposal', 'Negotiation', 'Closed Won', 'Closed Lost') GROUP BY stage
UNION ALL
SELECT 'contracts' AS table_name, 'status' AS column_name, CAST(status AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS row_count
FROM contracts WHERE status IS NOT NULL AND status NOT IN ('Active', 'Churned', 'Renewed') GROUP BY status
