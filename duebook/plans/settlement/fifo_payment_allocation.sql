-- uses: lined_up_debts, lined_up_credits
SELECT account_id, transaction_id, credit_kind, credit_id, credit_date,
       (least(d.upto, c.upto) - greatest(d.upto - d.amount, c.upto - c.amount))::DECIMAL(18, 2)
           AS allocated_amount,
       (credit_date - transaction_date)::INT AS days_to_credit
FROM lined_up_debts d JOIN lined_up_credits c USING (account_id)
WHERE c.upto > d.upto - d.amount AND d.upto > c.upto - c.amount
