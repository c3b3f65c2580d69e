-- uses: listed_documents, balance_rollup
SELECT transaction_id, d.customer_code, account_id AS vendor_code, transaction_date,
       reference_number, payment_due_date,
       (payment_due_date - DATE '2026-01-01')::INT AS days_overdue,
       payment_term, current_balance, total_balance
FROM listed_documents d JOIN balance_rollup b ON b.customer_code = d.account_id
WHERE section_no = 2 AND total_balance > 0
