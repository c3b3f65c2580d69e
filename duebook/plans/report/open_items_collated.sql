-- uses: account_nets
WITH folding AS (
    SELECT raw, translate(
        rtrim(raw, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS folded
    FROM (
        SELECT unnest([account_id, reference_number]) AS raw FROM account_transactions
        UNION SELECT unnest([account_id, vendor_code]) FROM account_relations
        UNION SELECT account_id FROM account_master
        UNION SELECT account_id FROM general_ledger
    )
), links AS (
    SELECT DISTINCT vendor_type_code, v.folded AS vendor, c.folded AS customer
    FROM account_relations JOIN folding v ON v.raw = vendor_code JOIN folding c ON c.raw = account_id
), known AS (
    SELECT DISTINCT account_type_code, folded AS id FROM account_master JOIN folding ON raw = account_id
), balances AS (
    SELECT if(account_type_code = 3, folded, customer) AS id, sum(net) AS total_balance
    FROM account_nets
    JOIN folding ON raw = account_id
    LEFT JOIN links ON account_type_code = 1 AND vendor_type_code = 1 AND vendor = folded
    GROUP BY 1
), places AS (
    SELECT 3 AS type_code, id, id AS customer_code, 1 AS section_no
    FROM known WHERE account_type_code = 3
    UNION ALL
    SELECT vendor_type_code, id, customer, 2
    FROM links JOIN known ON account_type_code = 1 AND id = vendor
), candidates AS (
    SELECT customer_code, section_no, transaction_id, transaction_date,
           n.folded AS reference_number, current_balance, total_balance
    FROM account_transactions d
    JOIN folding a ON a.raw = d.account_id
    LEFT JOIN folding n ON n.raw = d.reference_number
    JOIN places ON type_code = d.account_type_code AND places.id = a.folded
    JOIN balances ON balances.id = a.folded
    WHERE a.folded <> '' AND total_balance > 0
)
SELECT *, sum(current_balance) OVER newest_first AS running_balance,
       current_balance + least(total_balance - running_balance, 0) AS remaining_invoice_balance
FROM candidates
WINDOW newest_first AS (
    PARTITION BY customer_code
    ORDER BY transaction_date DESC NULLS LAST, reference_number DESC NULLS LAST
)
QUALIFY total_balance + current_balance > running_balance
