-- uses: listed_documents, account_nets
WITH rolled_back AS (
    SELECT account_type_code, account_id, net FROM account_nets
    UNION ALL
    SELECT account_type_code, account_id, -current_balance
    FROM account_transactions WHERE transaction_date > DATE '2026-01-01'
    UNION ALL
    SELECT account_type_code, account_id, amount FROM payments WHERE payment_date > DATE '2026-01-01'
), balances AS (
    SELECT if(account_type_code = 3, n.account_id, r.account_id) AS code, sum(net) AS total_balance
    FROM rolled_back n
    LEFT JOIN (SELECT DISTINCT * FROM account_relations WHERE vendor_type_code = 1) r
           ON account_type_code = vendor_type_code AND n.account_id = vendor_code
    GROUP BY code
)
SELECT customer_code, section_no, transaction_id, transaction_date, reference_number,
       current_balance, total_balance, sum(current_balance) OVER newest_first AS running_balance,
       current_balance + least(total_balance - running_balance, 0) AS remaining_invoice_balance
FROM listed_documents JOIN balances ON code = account_id
WHERE total_balance > 0 AND (transaction_date IS NULL OR transaction_date <= DATE '2026-01-01')
WINDOW newest_first AS (
    PARTITION BY customer_code
    ORDER BY transaction_date DESC NULLS LAST, reference_number DESC NULLS LAST
)
QUALIFY total_balance + current_balance > running_balance
