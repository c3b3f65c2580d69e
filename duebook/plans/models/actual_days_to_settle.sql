-- uses: lined_up_debts, invoice_settlement
SELECT transaction_id, account_id, (settled_date - transaction_date)::INT AS actual_days
FROM lined_up_debts JOIN invoice_settlement USING (account_id, transaction_id)
WHERE transaction_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30'
