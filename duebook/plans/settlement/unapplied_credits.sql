-- uses: lined_up_credits, fifo_payment_allocation
SELECT credit_kind, credit_id, account_id, credit_date, amount AS credit_amount,
       (amount - coalesce(used, 0))::DECIMAL(18, 2) AS unapplied_amount
FROM lined_up_credits
LEFT JOIN (
    SELECT credit_kind, credit_id, sum(allocated_amount) AS used
    FROM fifo_payment_allocation GROUP BY ALL
) USING (credit_kind, credit_id)
WHERE amount > coalesce(used, 0)
