-- uses: lined_up_debts, invoice_settlement
-- Lists every single overdue day, then finds the runs among them.
WITH overdue_days AS (
    SELECT d.account_id, transaction_id, unnest(generate_series(
               greatest(payment_due_date + 1, transaction_date),
               least(settled_date - 1, DATE '2026-01-01'),
               INTERVAL 1 DAY
           ))::DATE AS overdue_on
    FROM lined_up_debts d JOIN invoice_settlement USING (transaction_id)
    WHERE payment_due_date IS NOT NULL
), runs AS (
    SELECT *, overdue_on - (dense_rank() OVER (PARTITION BY account_id ORDER BY overdue_on))::INT
                  AS run
    FROM overdue_days
)
SELECT account_id, min(overdue_on) AS spell_start, max(overdue_on) AS spell_end,
       count(DISTINCT overdue_on)::INT AS spell_days, count(DISTINCT transaction_id) AS debt_count,
       max(overdue_on) = DATE '2026-01-01' AS ongoing
FROM runs
GROUP BY account_id, run
