WITH used AS (
    SELECT code_set, code, count(*) AS use_count
    FROM (
        SELECT 'source' AS code_set, application_code AS code FROM account_transactions
        UNION ALL SELECT 'debit_reason', debit_reason_code FROM account_transactions
        UNION ALL SELECT 'process', process_code FROM invoice_headers
        UNION ALL SELECT 'customer_type', customer_type_code::VARCHAR FROM account_master
        UNION ALL SELECT 'customer_name', account_id FROM account_transactions
                  WHERE account_type_code = 3
    )
    WHERE code <> ''
    GROUP BY ALL
), defined AS (
    SELECT code_set, code, lang_code, description FROM code_definitions
    UNION
    SELECT 'customer_name', account_id, lang_code, account_name
    FROM account_descriptions WHERE account_type_code = 3
)
SELECT code_set, code,
       CASE WHEN turkish.lang_code IS NOT NULL THEN 'no_text'
            WHEN (code_set, code) IN (SELECT (code_set, code) FROM defined) THEN 'other_language'
            ELSE 'undefined' END AS reason,
       use_count
FROM used LEFT JOIN (SELECT * FROM defined WHERE lang_code = 'TR') turkish USING (code_set, code)
WHERE coalesce(turkish.description, '') = ''
