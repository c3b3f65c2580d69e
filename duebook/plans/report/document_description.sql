-- uses: code_texts
SELECT transaction_id,
       if(line_description IS NULL, NULL, concat(
           if(application_code = 'Invoi', process.text, NULL),
           if(coalesce(application_code, 'Invoi') = 'Invoi'
              AND debit_reason_code IS DISTINCT FROM '', ' - ', NULL),
           reason.text,
           ' - ' || nullif(line_description, '')
       )) AS description,
       coalesce(source.text, '') AS application_description
FROM account_transactions
LEFT JOIN invoice_headers ON invoice_header_id = application_id
LEFT JOIN code_texts process ON process.code_set = 'process' AND process.code = process_code
LEFT JOIN code_texts reason ON reason.code_set = 'debit_reason' AND reason.code = debit_reason_code
LEFT JOIN code_texts source ON source.code_set = 'source' AND source.code = application_code
