-- uses: fifo_payment_allocation
WITH weighted AS (
    SELECT a.account_id, (allocated_amount::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
           greatest(days_to_credit, 0) AS days, payment_due_date - DATE '0001-01-01' AS due_day
    FROM fifo_payment_allocation a JOIN account_transactions USING (transaction_id)
), figures AS (
    SELECT account_type_code, account_id, (sum(cents * days) // sum(cents))::INT AS mean_days,
           DATE '0001-01-01'
               + (sum(cents * due_day) // sum(cents) FILTER (due_day IS NOT NULL))::INT AS mean_due
    FROM weighted JOIN account_master USING (account_id)
    WHERE account_type_code = 3
    GROUP BY ALL
)
SELECT account_type_code, account_id,
       coalesce(mean_days, p.average_day_debit) AS average_day_debit,
       if(mean_days IS NULL, p.average_due_date_debit, mean_due) AS average_due_date_debit,
       CASE WHEN mean_days IS NULL THEN 'kept' WHEN p.account_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM account_profiles p FULL JOIN figures USING (account_type_code, account_id)
