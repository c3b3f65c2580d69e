-- uses: open_items
SELECT office_code, percent_no, len(lateness) AS item_count,
       lateness[(percent_no * item_count + 99) // 100] AS days_late
FROM (
    SELECT office_code, unnest([50, 75, 90, 99]) AS percent_no,
           list_sort(list((DATE '2026-01-01' - payment_due_date)::INT)) AS lateness
    FROM open_items JOIN account_transactions USING (transaction_id)
    WHERE remaining_invoice_balance > 0 AND payment_due_date IS NOT NULL
    GROUP BY office_code
)
