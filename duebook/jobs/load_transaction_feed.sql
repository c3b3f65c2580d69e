-- uses: judged_changes
SELECT change_id, change_type, transaction_id, verdict, transaction_date, payment_due_date,
       amount_debit, amount_credit, current_balance
FROM judged_changes
