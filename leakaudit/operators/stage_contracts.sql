WITH s_contracts AS (
    SELECT contract_id, opportunity_id, account_id, CASE WHEN renewal_of = '' THEN NULL ELSE renewal_of END AS renewal_of,
           start_date, end_date, term_months, acv, status
    FROM contracts
)
SELECT * FROM s_contracts
