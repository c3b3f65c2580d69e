-- uses: customer_statement
SELECT account_id, month_start,
       sum(if(entry_date < month_start, entry_amount, 0)) AS opening_balance,
       sum(if(inside AND entry_kind = 'document', greatest(entry_amount, 0), 0)) AS charged_amount,
       sum(if(inside AND entry_kind = 'document', greatest(-entry_amount, 0), 0)) AS credited_amount,
       sum(if(inside AND entry_kind = 'payment', -entry_amount, 0)) AS paid_amount,
       opening_balance + charged_amount - credited_amount - paid_amount AS closing_balance
FROM (
    SELECT *, entry_date BETWEEN month_start AND last_day(month_start) AS inside
    FROM (SELECT *, make_date(2025, unnest(range(1, 13)), 1) AS month_start FROM customer_statement)
    WHERE entry_date <= DATE '2025-12-31'
)
GROUP BY account_id, month_start
