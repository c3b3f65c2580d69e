-- uses: aging_report
SELECT balance_date, company_code, count(*) AS item_count,
       count(DISTINCT customer_code) AS customer_count, sum(remaining_invoice_balance) AS open_amount,
       sum(if(payment_due_date < balance_date, remaining_invoice_balance, 0)) AS overdue_amount
FROM (SELECT *, unnest([DATE '2026-01-01', DATE '2026-02-01']) AS balance_date FROM aging_report)
GROUP BY balance_date, company_code
