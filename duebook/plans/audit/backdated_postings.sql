SELECT transaction_id, company_code, transaction_date,
       max(transaction_date) OVER (
           PARTITION BY company_code ORDER BY transaction_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS books_date,
       (books_date - transaction_date)::INT AS days_back, current_balance
FROM account_transactions
QUALIFY days_back > 30
