-- uses: open_items, document_description, account_enrichment
SELECT i.customer_code, a.customer_description, d.company_code, d.office_code, d.transaction_date,
       d.reference_number, d.ref_number, d.payment_due_date,
       (d.payment_due_date - DATE '2026-01-01')::INT AS days_overdue,
       t.description, d.amount_debit, d.current_balance, i.total_balance,
       a.* EXCLUDE (account_type_code, account_id, customer_description),
       d.application_code, t.application_description, i.running_balance, i.remaining_invoice_balance
FROM open_items i
JOIN account_transactions d USING (transaction_id)
JOIN document_description t USING (transaction_id)
JOIN account_enrichment a
  ON a.account_id = d.account_id AND a.account_type_code = if(i.section_no = 1, 3, 1)
