-- uses: lined_up_debts, lined_up_credits, aging_buckets
-- Every debt that was open at a month end from January 2024 to January 2026.
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)))
        AS month_end
), credited AS (
    SELECT account_id, month_end, sum(amount) AS received
    FROM lined_up_credits JOIN month_ends ON credit_date <= month_end
    GROUP BY ALL
)
SELECT transaction_id, account_id, month_end, coalesce(bucket_name, 'no_due_date') AS bucket,
       least(amount, upto - coalesce(received, 0)) AS unpaid
FROM lined_up_debts
JOIN month_ends ON transaction_date <= month_end
LEFT JOIN credited USING (account_id, month_end)
LEFT JOIN aging_buckets ON month_end - payment_due_date BETWEEN first_day AND last_day
WHERE upto > coalesce(received, 0)
