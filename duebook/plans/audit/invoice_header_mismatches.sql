SELECT transaction_id, coalesce(application_id, h.invoice_header_id) AS invoice_header_id,
       CASE WHEN transaction_id IS NULL THEN 'no_document'
            WHEN application_id IS NULL THEN 'no_link'
            WHEN h.invoice_header_id IS NULL THEN 'no_header'
            WHEN transaction_date IS DISTINCT FROM invoice_date THEN 'date_differs' END AS issue,
       transaction_date, invoice_date
FROM (SELECT * FROM account_transactions WHERE application_code = 'Invoi')
FULL JOIN invoice_headers h ON h.invoice_header_id = application_id
WHERE issue IS NOT NULL
