-- uses: open_items, merge_transaction_changes, balance_rollup
WITH places AS (
    SELECT account_type_code, account_id, account_id AS customer_code, 1 AS section_no
    FROM account_master WHERE account_type_code = 3
    UNION
    SELECT vendor_type_code, vendor_code, r.account_id, 2
    FROM account_relations r
    JOIN account_master m ON m.account_type_code = 1 AND m.account_id = vendor_code
), corrected AS (
    SELECT p.customer_code, section_no, transaction_id,
           total_balance + current_balance - sum(current_balance) OVER newest_first AS room,
           least(room, current_balance) AS new_amount
    FROM merge_transaction_changes
    JOIN places p USING (account_type_code, account_id)
    JOIN balance_rollup b ON b.customer_code = account_id
    WHERE account_id <> '' AND total_balance > 0
    WINDOW newest_first AS (
        PARTITION BY p.customer_code
        ORDER BY transaction_date DESC NULLS LAST, reference_number DESC NULLS LAST
    )
    QUALIFY room > 0
)
SELECT customer_code, section_no, transaction_id,
       CASE WHEN new_amount IS NULL THEN 'closed'
            WHEN remaining_invoice_balance IS NULL THEN 'opened'
            ELSE 'changed' END AS movement,
       remaining_invoice_balance AS old_amount, new_amount
FROM open_items FULL JOIN corrected USING (customer_code, section_no, transaction_id)
WHERE remaining_invoice_balance IS DISTINCT FROM new_amount
