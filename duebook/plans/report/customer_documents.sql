-- uses: listed_documents, balance_rollup
SELECT transaction_id, customer_code, transaction_date, reference_number, payment_due_date,
       (payment_due_date - DATE '2026-01-01')::INT AS days_overdue,
       payment_term, current_balance, total_balance
FROM listed_documents JOIN balance_rollup USING (customer_code)
WHERE section_no = 1 AND total_balance > 0
