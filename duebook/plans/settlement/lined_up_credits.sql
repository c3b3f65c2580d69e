SELECT *, sum(amount) OVER (
              PARTITION BY account_id ORDER BY credit_date, credit_kind = 'payment', credit_id
          ) AS upto
FROM (
    SELECT 'payment' AS credit_kind, payment_id AS credit_id, account_id,
           payment_date AS credit_date, amount
    FROM payments WHERE account_type_code = 3
    UNION ALL
    SELECT 'document', transaction_id, account_id, transaction_date, -current_balance
    FROM account_transactions WHERE account_type_code = 3
)
WHERE account_id IS NOT NULL AND credit_date IS NOT NULL AND amount > 0
