-- uses: running_balance
SELECT *, current_balance + least(total_balance - r.running_balance, 0) AS remaining_invoice_balance
FROM running_balance r
WHERE total_balance + current_balance > r.running_balance
