-- uses: code_texts, current_salesperson
WITH joined AS (
    SELECT *
    FROM account_master
    LEFT JOIN (SELECT DISTINCT * FROM account_descriptions WHERE lang_code = 'TR')
        USING (account_type_code, account_id)
    LEFT JOIN account_profiles USING (account_type_code, account_id)
    LEFT JOIN current_salesperson USING (account_type_code, account_id)
    LEFT JOIN (SELECT DISTINCT * FROM account_addresses) USING (address_link_id)
    LEFT JOIN code_texts ON code_set = 'customer_type' AND code = customer_type_code::VARCHAR
)
SELECT account_type_code, account_id, coalesce(account_name, '') AS customer_description,
       payment_term, coalesce(average_day_debit, 0) AS average_day_debit,
       coalesce(average_due_date_debit, DATE '1900-01-01') AS average_due_date_debit,
       sales_channel_code, coalesce(COLUMNS('^salesperson_.*'), '') AS '\0',
       customer_type_code, coalesce(text, '') AS customer_type_description,
       coalesce(COLUMNS('^(address$|(address_type|zip|district|city|state|country|tax)_.*)'), '')
           AS '\0',
       COLUMNS('^attribute(.*)') AS 'at_att\1'
FROM joined
