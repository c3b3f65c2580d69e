SELECT entry_kind, entry_id, account_id, row_number() OVER in_order AS line_no, entry_date,
       entry_amount, sum(entry_amount) OVER in_order AS balance_after
FROM (
    SELECT 'document' AS entry_kind, transaction_id AS entry_id, account_type_code, account_id,
           transaction_date AS entry_date, coalesce(current_balance, 0) AS entry_amount
    FROM account_transactions
    UNION ALL
    SELECT 'payment', payment_id, account_type_code, account_id, payment_date, coalesce(-amount, 0)
    FROM payments
)
WHERE account_type_code = 3 AND account_id IS NOT NULL
WINDOW in_order AS (
    PARTITION BY account_id ORDER BY entry_date NULLS FIRST, entry_kind = 'payment', entry_id
)
