WITH invoices AS (
    SELECT transaction_id, account_id, current_balance
    FROM account_transactions
    WHERE account_type_code = 3 AND application_code = 'Invoi' AND current_balance > 0
), centres AS (
    SELECT account_id, list_sort(list(current_balance))[(count(*) + 1) // 2] AS median_amount
    FROM invoices GROUP BY account_id HAVING count(*) >= 8
), spreads AS (
    SELECT account_id, median_amount,
           list_sort(list(abs(current_balance - median_amount)))[(count(*) + 1) // 2]::DECIMAL(18, 2)
               AS median_deviation
    FROM invoices JOIN centres USING (account_id) GROUP BY account_id, median_amount
)
SELECT invoices.*, median_amount, median_deviation
FROM invoices JOIN spreads USING (account_id)
WHERE current_balance - median_amount > 10 * median_deviation::DECIMAL(38, 2)
