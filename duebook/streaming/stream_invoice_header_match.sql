-- uses: code_texts
SELECT transaction_id, invoice_header_id, transaction_date, invoice_date, process_code,
       coalesce(text, '') AS process_text
FROM account_transactions
JOIN invoice_headers ON invoice_header_id = application_id
LEFT JOIN code_texts ON code_set = 'process' AND code = process_code
WHERE application_code = 'Invoi'
