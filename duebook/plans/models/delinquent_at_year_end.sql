-- uses: lined_up_debts, invoice_settlement
SELECT account_id, count(*) FILTER (
           transaction_date <= DATE '2025-12-31' AND DATE '2025-12-31' - payment_due_date > 90
           AND (settled_date IS NULL OR settled_date > DATE '2025-12-31')
       ) > 0 AS delinquent
FROM lined_up_debts JOIN invoice_settlement USING (account_id, transaction_id)
GROUP BY account_id
HAVING min(transaction_date) <= DATE '2025-06-30'
