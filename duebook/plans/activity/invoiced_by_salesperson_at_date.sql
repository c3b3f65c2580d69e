SELECT coalesce((
           SELECT representative_id
           FROM salesperson_assignments a
           JOIN code_definitions ON code_set = 'salesperson' AND code = representative_id
           WHERE a.account_type_code = 3 AND a.account_id = d.account_id
             AND (start_date IS NULL OR start_date <= d.transaction_date)
           ORDER BY start_date DESC NULLS LAST, representative_id
           LIMIT 1
       ), '') AS salesperson_code,
       date_trunc('month', transaction_date)::DATE AS month_start,
       count(*) AS invoice_count, count(DISTINCT account_id) AS customer_count,
       coalesce(sum(current_balance), 0) AS invoiced_amount
FROM account_transactions d
WHERE account_type_code = 3 AND application_code = 'Invoi' AND transaction_date IS NOT NULL
GROUP BY 1, 2
