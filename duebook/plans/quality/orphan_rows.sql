WITH pointers (child_table, child_column, parent, missing_value) AS (
    SELECT child, 'account_id', 'accounts', account_type_code || ':' || account_id
    FROM (
        SELECT 'account_transactions' AS child, account_type_code, account_id
        FROM account_transactions
        UNION ALL SELECT 'general_ledger', account_type_code, account_id FROM general_ledger
        UNION ALL SELECT 'payments', account_type_code, account_id FROM payments
        UNION ALL SELECT 'account_profiles', account_type_code, account_id FROM account_profiles
        UNION ALL SELECT 'account_descriptions', account_type_code, account_id
                  FROM account_descriptions
        UNION ALL SELECT 'salesperson_assignments', account_type_code, account_id
                  FROM salesperson_assignments
    )
    UNION ALL SELECT 'account_transactions', 'application_id', 'headers', application_id::VARCHAR
              FROM account_transactions
    UNION ALL SELECT 'account_profiles', 'address_link_id', 'addresses', address_link_id::VARCHAR
              FROM account_profiles
    UNION ALL SELECT 'account_transactions', 'application_code', 'set source', application_code
              FROM account_transactions
    UNION ALL SELECT 'account_transactions', 'debit_reason_code', 'set debit_reason',
                     debit_reason_code
              FROM account_transactions
    UNION ALL SELECT 'invoice_headers', 'process_code', 'set process', process_code
              FROM invoice_headers
    UNION ALL SELECT 'account_master', 'customer_type_code', 'set customer_type',
                     customer_type_code::VARCHAR
              FROM account_master
    UNION ALL SELECT 'salesperson_assignments', 'representative_id', 'set salesperson',
                     representative_id
              FROM salesperson_assignments
), targets (parent, missing_value) AS (
    SELECT 'accounts', account_type_code || ':' || account_id FROM account_master
    UNION ALL SELECT 'headers', invoice_header_id::VARCHAR FROM invoice_headers
    UNION ALL SELECT 'addresses', address_link_id::VARCHAR FROM account_addresses
    UNION ALL SELECT 'set ' || code_set, code FROM code_definitions
)
SELECT child_table, child_column, missing_value, count(*) AS orphan_count
FROM pointers ANTI JOIN targets USING (parent, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
