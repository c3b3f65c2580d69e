-- uses: relation_arcs, open_items
WITH RECURSIVE reach (account, hops, origin) USING KEY (account) AS (
    SELECT DISTINCT {'id': customer_code, 'type': 3}, 0, customer_code
    FROM open_items JOIN account_transactions USING (transaction_id)
    WHERE remaining_invoice_balance > 0 AND DATE '2026-01-01' - payment_due_date > 90
    UNION ALL
    SELECT b, hops + 1, min(origin)
    FROM reach JOIN relation_arcs ON a = account
    WHERE NOT EXISTS (FROM recurring.reach seen WHERE seen.account = b)
    GROUP BY b, hops
)
SELECT account.type AS account_type_code, account.id AS account_id, hops,
       origin AS nearest_customer_code
FROM reach
