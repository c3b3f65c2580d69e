WITH checked AS (
    SELECT DISTINCT *,
           list_bool_or([
               NOT regexp_full_match(text, '[0-9]{8}') OR text < '0001'
               OR try(make_date(text[1:4]::INT, text[5:6]::INT, text[7:8]::INT)) IS NULL
               FOR text IN [transaction_date, payment_due_date] IF text IS NOT NULL
           ]) AS has_bad_date,
           list_bool_or([
               NOT regexp_full_match(text, '-?[0-9]{1,16}([.][0-9][0-9]?)?')
               FOR text IN [amount_debit, amount_credit, current_balance]
           ]) AS has_bad_amount
    FROM transaction_feed
), judged AS (
    SELECT * EXCLUDE (has_bad_date, has_bad_amount), CASE
        WHEN (change_type = 'I' AND transaction_id IS NULL
              OR change_type IN ('U', 'D') AND transaction_id IS NOT NULL) IS NOT TRUE
            THEN 'bad_change'
        WHEN change_type = 'D' THEN 'ok'
        WHEN has_bad_date THEN 'bad_date'
        WHEN has_bad_amount THEN 'bad_amount'
        WHEN length(line_description) > 255
          OR greatest(length(company_code), length(office_code)) > 10
          OR greatest(length(account_id), length(reference_number), length(ref_number),
                      length(application_code), length(debit_reason_code)) > 50
            THEN 'too_long'
        WHEN account_type_code IS NOT NULL AND account_id IS NOT NULL AND NOT EXISTS (
            FROM account_master m
            WHERE m.account_type_code = c.account_type_code AND m.account_id = c.account_id
        ) THEN 'unknown_account'
        WHEN application_id IS NOT NULL
         AND application_id NOT IN (SELECT invoice_header_id FROM invoice_headers)
            THEN 'unknown_header'
        WHEN application_code IS NOT NULL AND application_code NOT IN (
            SELECT code FROM code_definitions WHERE code_set = 'source'
        ) OR debit_reason_code IS NOT NULL AND debit_reason_code NOT IN (
            SELECT code FROM code_definitions WHERE code_set = 'debit_reason'
        ) THEN 'unknown_code'
        ELSE 'ok' END AS verdict
    FROM checked c
)
SELECT * EXCLUDE (changed_at, received_at, has_values) REPLACE (
    strptime(if(has_values, transaction_date, NULL), '%Y%m%d')::DATE AS transaction_date,
    strptime(if(has_values, payment_due_date, NULL), '%Y%m%d')::DATE AS payment_due_date,
    if(has_values, amount_debit, NULL)::DECIMAL(18, 2) AS amount_debit,
    if(has_values, amount_credit, NULL)::DECIMAL(18, 2) AS amount_credit,
    if(has_values, current_balance, NULL)::DECIMAL(18, 2) AS current_balance
)
FROM (SELECT *, verdict = 'ok' AND change_type <> 'D' AS has_values FROM judged)
