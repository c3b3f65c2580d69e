-- uses: invoice_settlement
SELECT transaction_id, d.account_id, transaction_date, current_balance, open_amount
FROM invoice_settlement JOIN account_transactions d USING (transaction_id)
WHERE status <> 'closed'
