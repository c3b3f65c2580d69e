-- uses: account_nets
SELECT transaction_id, account_id AS vendor_code,
       (payment_due_date - DATE '2026-01-01')::INT AS days_overdue,
       -current_balance AS payable_amount, -net AS payable_balance,
       sum(-current_balance) OVER newest_first AS running_payable,
       payable_amount + least(payable_balance - running_payable, 0) AS remaining_payable
FROM account_transactions
JOIN account_master USING (account_type_code, account_id)
JOIN account_nets USING (account_type_code, account_id)
WHERE account_type_code = 1 AND account_id <> '' AND net < 0
WINDOW newest_first AS (
    PARTITION BY account_id
    ORDER BY transaction_date DESC NULLS LAST, reference_number DESC NULLS LAST
)
QUALIFY payable_balance + payable_amount > running_payable
