-- uses: open_items, aging_buckets
SELECT customer_code, company_code, office_code, payment_due_date,
       remaining_invoice_balance AS amount, DATE '2026-01-01' - payment_due_date AS days_late,
       coalesce(bucket_name, 'no_due_date') AS bucket
FROM open_items
JOIN account_transactions USING (transaction_id)
LEFT JOIN aging_buckets ON DATE '2026-01-01' - payment_due_date BETWEEN first_day AND last_day
