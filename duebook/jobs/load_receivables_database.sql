WITH codes AS (
    SELECT list(code_set || '/' || code) AS known FROM code_definitions
), accounts AS (
    SELECT *, customer_type_code IS NULL
              OR list_contains((FROM codes), 'customer_type/' || customer_type_code) AS fits
    FROM account_master
), headers AS (
    SELECT *, process_code IS NULL OR list_contains((FROM codes), 'process/' || process_code) AS fits
    FROM invoice_headers
), offered (table_name, content, account, fits) AS (
    SELECT if(code_set = 'salesperson', 'sales_personnel', code_set || '_definitions'),
           t::VARCHAR, NULL::VARCHAR, true
    FROM code_definitions t
    UNION ALL SELECT 'account_relations', t::VARCHAR, NULL, true FROM account_relations t
    UNION ALL SELECT 'account_addresses', t::VARCHAR, NULL, true FROM account_addresses t
    UNION ALL SELECT 'account_master', t::VARCHAR, NULL, fits FROM accounts t
    UNION ALL SELECT 'invoice_headers', t::VARCHAR, NULL, fits FROM headers t
    UNION ALL SELECT 'account_descriptions', t::VARCHAR, account_type_code || ':' || account_id, true
              FROM account_descriptions t
    UNION ALL SELECT 'general_ledger', t::VARCHAR, account_type_code || ':' || account_id, true
              FROM general_ledger t
    UNION ALL SELECT 'payments', t::VARCHAR, account_type_code || ':' || account_id, true
              FROM payments t
    UNION ALL SELECT unnest(['account_attributes', 'average_payment_days']), t::VARCHAR,
                     account_type_code || ':' || account_id, true
              FROM account_profiles t
    UNION ALL SELECT 'account_defaults', t::VARCHAR, account_type_code || ':' || account_id,
                     address_link_id IS NULL
                     OR address_link_id IN (SELECT address_link_id FROM account_addresses)
              FROM account_profiles t
    UNION ALL SELECT 'salesperson_assignments', t::VARCHAR, account_type_code || ':' || account_id,
                     list_contains((FROM codes), 'salesperson/' || representative_id)
              FROM salesperson_assignments t
    UNION ALL SELECT 'account_transactions', t::VARCHAR, account_type_code || ':' || account_id,
                     (application_id IS NULL
                      OR application_id IN (SELECT invoice_header_id FROM headers WHERE fits))
                     AND (application_code IS NULL
                          OR list_contains((FROM codes), 'source/' || application_code))
                     AND (debit_reason_code IS NULL
                          OR list_contains((FROM codes), 'debit_reason/' || debit_reason_code))
              FROM account_transactions t
), judged AS (
    SELECT table_name, content, (fits AND (account IS NULL OR account IN (
               SELECT account_type_code || ':' || account_id FROM accounts a WHERE a.fits
           ))) IS TRUE AS loads
    FROM offered
)
SELECT table_name, count(content) AS source_rows,
       count(content) - count(DISTINCT content) AS repeated_rows,
       count(DISTINCT content) FILTER (NOT loads) AS rejected_rows,
       count(DISTINCT content) FILTER (loads) AS loaded_rows
FROM unnest([
    'process_definitions', 'debit_reason_definitions', 'customer_type_definitions',
    'source_definitions', 'sales_personnel', 'account_master', 'account_descriptions',
    'account_addresses', 'account_defaults', 'account_attributes', 'account_relations',
    'salesperson_assignments', 'average_payment_days', 'invoice_headers', 'account_transactions',
    'general_ledger', 'payments'
]) AS targets (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
