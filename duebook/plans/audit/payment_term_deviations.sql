SELECT account_id, payment_term, count(*) AS invoice_count,
       count(*) FILTER (extra > 0) AS longer_count, count(*) FILTER (extra < 0) AS shorter_count,
       max(extra)::INT AS max_extra_days, sum(if(extra > 0, current_balance, 0)) AS extended_amount
FROM (
    SELECT *, payment_due_date - transaction_date - payment_term AS extra
    FROM account_transactions JOIN account_master USING (account_type_code, account_id)
)
WHERE account_type_code = 3 AND application_code = 'Invoi' AND current_balance > 0
  AND extra IS NOT NULL
GROUP BY account_id, payment_term
HAVING bool_or(extra <> 0)
