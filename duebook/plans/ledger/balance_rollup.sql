-- uses: ledger_books
SELECT customer_code,
       sum(b.amount_debit) AS amount_debit,
       sum(b.amount_credit) AS amount_credit,
       coalesce(sum(b.amount_debit), 0) - coalesce(sum(b.amount_credit), 0) AS total_balance
FROM ledger_books b
GROUP BY customer_code
