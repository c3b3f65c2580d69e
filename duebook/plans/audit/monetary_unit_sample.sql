-- In cents, the points lie at the odd multiples of 12,500,000.
SELECT transaction_id, account_id, amount_debit, cumulative_amount,
       (((cumulative_amount * 100)::HUGEINT + 12500000) // 25000000
        - (((cumulative_amount - amount_debit) * 100)::HUGEINT + 12500000) // 25000000)::BIGINT
           AS hit_count
FROM (
    SELECT *, sum(amount_debit) OVER (ORDER BY transaction_id) AS cumulative_amount
    FROM account_transactions
    WHERE account_type_code = 3 AND amount_debit > 0
)
WHERE hit_count > 0
