-- uses: ledger_books, balance_rollup
SELECT customer_code,
       (SELECT count(*) FROM ledger_books p WHERE p.customer_code IS NOT DISTINCT FROM b.customer_code)
           AS posting_count,
       amount_debit, amount_credit, total_balance
FROM balance_rollup b
