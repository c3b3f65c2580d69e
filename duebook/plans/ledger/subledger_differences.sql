SELECT account_type_code, account_id,
       coalesce(sum(amount) FILTER (book = 'ledger'), 0) AS ledger_net,
       coalesce(sum(amount) FILTER (book = 'documents'), 0) AS document_net,
       coalesce(sum(amount) FILTER (book = 'payments'), 0) AS paid_amount,
       ledger_net + paid_amount - document_net AS difference
FROM (
    SELECT 'payments' AS book, account_type_code, account_id, amount FROM payments
    UNION ALL
    SELECT 'ledger', account_type_code, account_id, unnest([amount_debit, -amount_credit])
    FROM general_ledger
    UNION ALL
    SELECT 'documents', account_type_code, account_id, unnest([amount_debit, -amount_credit])
    FROM account_transactions
)
GROUP BY account_type_code, account_id
HAVING difference <> 0
