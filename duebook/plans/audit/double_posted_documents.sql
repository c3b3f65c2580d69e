SELECT transaction_id, min(transaction_id) OVER copies AS original_id,
       count(*) OVER copies AS copy_count,
       account_type_code, account_id, reference_number, current_balance
FROM account_transactions
WINDOW copies AS (
    PARTITION BY account_type_code, account_id, company_code, office_code, transaction_date,
                 reference_number, ref_number, payment_due_date, application_id, application_code,
                 debit_reason_code, line_description, amount_debit, amount_credit, current_balance
)
QUALIFY transaction_id > original_id
