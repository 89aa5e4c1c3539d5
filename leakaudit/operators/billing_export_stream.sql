WITH trimmed AS (
    SELECT delivery_no, lower(nullif(trim(action, ' '), '')) AS action, nullif(trim(bill_no, ' '), '') AS bill_no,
           nullif(trim(contract_no, ' '), '') AS contract_no, nullif(trim(customer_no, ' '), '') AS customer_no,
           nullif(trim(issued_on, ' '), '') AS issued_on, nullif(trim(service_month, ' '), '') AS service_month,
           nullif(trim(net_amount, ' '), '') AS net_amount
    FROM billing_export
),
typed AS (
    SELECT delivery_no, action, bill_no AS invoice_id, contract_no AS contract_id, customer_no AS account_id,
           CASE WHEN regexp_full_match(issued_on, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                THEN TRY_CAST(substr(issued_on, 7, 4) || '-' || substr(issued_on, 4, 2) || '-' || substr(issued_on, 1, 2) AS DATE) END AS invoice_date,
           CASE WHEN regexp_full_match(service_month, '[0-9]{2}/[0-9]{4}')
                THEN TRY_CAST(substr(service_month, 4, 4) || '-' || substr(service_month, 1, 2) || '-01' AS DATE) END AS period_month,
           CASE WHEN regexp_full_match(net_amount, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2}')
                THEN TRY_CAST(replace(replace(net_amount, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS amount
    FROM trimmed
),
last_change AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY delivery_no DESC) AS rn
    FROM typed
    WHERE invoice_id IS NOT NULL
      AND (action = 'void' OR action IN ('new', 'change') AND contract_id IS NOT NULL AND account_id IS NOT NULL
           AND invoice_date IS NOT NULL AND period_month IS NOT NULL AND amount IS NOT NULL)
)
SELECT invoice_id, contract_id, account_id, invoice_date, period_month, amount
FROM last_change WHERE rn = 1 AND action <> 'void'
