-- uses: open_items, open_items_customer_balance
SELECT customer_code,
       count(*) FILTER (v.remaining_invoice_balance IS NULL) AS report_only_count,
       count(*) FILTER (r.remaining_invoice_balance IS NULL) AS variant_only_count,
       count(*) FILTER (r.remaining_invoice_balance <> v.remaining_invoice_balance) AS changed_count,
       coalesce(sum(r.remaining_invoice_balance), 0) AS report_amount,
       coalesce(sum(v.remaining_invoice_balance), 0) AS variant_amount
FROM open_items r
FULL JOIN open_items_customer_balance v USING (customer_code, section_no, transaction_id)
GROUP BY customer_code
HAVING report_only_count + variant_only_count + changed_count > 0
