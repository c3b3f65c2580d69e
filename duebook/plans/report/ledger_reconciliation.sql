-- uses: balance_rollup, open_items
SELECT customer_code, coalesce(total_balance, 0) AS ledger_balance,
       coalesce(items, 0) AS item_count, coalesce(amount, 0) AS open_amount,
       open_amount - greatest(ledger_balance, 0) AS difference,
       CASE sign(difference) WHEN 0 THEN 'matched' WHEN 1 THEN 'over' ELSE 'short' END AS status
FROM balance_rollup
FULL JOIN (
    SELECT customer_code, count(*) AS items, sum(remaining_invoice_balance) AS amount
    FROM open_items GROUP BY customer_code
) USING (customer_code)
WHERE customer_code IS NOT NULL
