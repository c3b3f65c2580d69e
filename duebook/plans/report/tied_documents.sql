-- uses: running_balance, open_items
SELECT customer_code, r.transaction_date, r.reference_number, count(*) AS document_count,
       coalesce(sum(r.current_balance), 0) AS tied_amount,
       count(remaining_invoice_balance) AS open_count,
       coalesce(sum(remaining_invoice_balance), 0) AS open_amount
FROM running_balance r LEFT JOIN open_items USING (customer_code, section_no, transaction_id)
GROUP BY ALL
HAVING count(*) >= 2
