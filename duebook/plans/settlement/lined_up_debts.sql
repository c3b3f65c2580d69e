SELECT account_id, transaction_id, transaction_date, payment_due_date, current_balance AS amount,
       sum(current_balance) OVER (
           PARTITION BY account_id
           ORDER BY transaction_date, reference_number NULLS FIRST, transaction_id
       ) AS upto
FROM account_transactions
WHERE account_type_code = 3 AND account_id IS NOT NULL AND transaction_date IS NOT NULL
  AND current_balance > 0
