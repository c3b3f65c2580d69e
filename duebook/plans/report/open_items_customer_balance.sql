-- uses: listed_documents, balance_rollup
SELECT customer_code, section_no, transaction_id, transaction_date, reference_number,
       current_balance, total_balance, sum(current_balance) OVER newest_first AS running_balance,
       current_balance + least(total_balance - running_balance, 0) AS remaining_invoice_balance
FROM listed_documents JOIN balance_rollup USING (customer_code)
WHERE total_balance > 0
WINDOW newest_first AS (
    PARTITION BY customer_code
    ORDER BY transaction_date DESC NULLS LAST, reference_number DESC NULLS LAST
)
QUALIFY total_balance + current_balance > running_balance
