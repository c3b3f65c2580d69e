-- uses: open_items
SELECT customer_code, section_no, transaction_id, reference_number, current_balance,
       remaining_invoice_balance, current_balance - remaining_invoice_balance AS closed_amount,
       remaining_invoice_balance::DOUBLE / current_balance::DOUBLE AS open_share
FROM open_items
WHERE running_balance > total_balance
