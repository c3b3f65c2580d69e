-- uses: listed_documents, balance_rollup
SELECT d.customer_code, section_no, transaction_id, transaction_date, reference_number,
       current_balance, total_balance, sum(current_balance) OVER newest_first AS running_balance
FROM listed_documents d JOIN balance_rollup b ON b.customer_code = d.account_id
WHERE total_balance > 0
WINDOW newest_first AS (
    PARTITION BY d.customer_code
    ORDER BY transaction_date DESC NULLS LAST, reference_number DESC NULLS LAST
)
