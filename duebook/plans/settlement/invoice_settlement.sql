-- uses: lined_up_debts, fifo_payment_allocation
SELECT transaction_id, account_id, coalesce(received, 0)::DECIMAL(18, 2) AS paid_amount,
       (amount - paid_amount)::DECIMAL(18, 2) AS open_amount,
       CASE 0 WHEN paid_amount THEN 'open' WHEN open_amount THEN 'closed' ELSE 'partial' END
           AS status,
       if(open_amount = 0, greatest(transaction_date, last_credit), NULL) AS settled_date,
       (settled_date - payment_due_date)::INT AS days_late
FROM lined_up_debts
LEFT JOIN (
    SELECT transaction_id, sum(allocated_amount) AS received, max(credit_date) AS last_credit
    FROM fifo_payment_allocation GROUP BY transaction_id
) USING (transaction_id)
