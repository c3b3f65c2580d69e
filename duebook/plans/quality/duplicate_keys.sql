SELECT table_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3,
       count(*) AS row_count, count(DISTINCT content) AS version_count
FROM (
    SELECT 'account_transactions' AS table_name, [transaction_id::VARCHAR] AS key,
           t::VARCHAR AS content
    FROM account_transactions t
    UNION ALL SELECT 'general_ledger', [ledger_id::VARCHAR], t::VARCHAR FROM general_ledger t
    UNION ALL SELECT 'payments', [payment_id::VARCHAR], t::VARCHAR FROM payments t
    UNION ALL SELECT 'invoice_headers', [invoice_header_id::VARCHAR], t::VARCHAR
              FROM invoice_headers t
    UNION ALL SELECT 'transaction_feed', [change_id::VARCHAR], t::VARCHAR FROM transaction_feed t
    UNION ALL SELECT 'account_addresses', [address_link_id::VARCHAR], t::VARCHAR
              FROM account_addresses t
    UNION ALL SELECT 'code_definitions', [code_set, code], t::VARCHAR FROM code_definitions t
    UNION ALL SELECT 'account_relations', [vendor_type_code::VARCHAR, vendor_code, account_id],
                     t::VARCHAR
              FROM account_relations t
    UNION ALL SELECT 'account_master', [account_type_code::VARCHAR, account_id], t::VARCHAR
              FROM account_master t
    UNION ALL SELECT 'account_profiles', [account_type_code::VARCHAR, account_id], t::VARCHAR
              FROM account_profiles t
    UNION ALL SELECT 'account_descriptions', [account_type_code::VARCHAR, account_id, lang_code],
                     t::VARCHAR
              FROM account_descriptions t
    UNION ALL SELECT 'salesperson_assignments',
                     [account_type_code::VARCHAR, account_id, representative_id], t::VARCHAR
              FROM salesperson_assignments t
)
GROUP BY table_name, key
HAVING count(*) > 1 OR list_count(key) < len(key)
