-- uses: month_end_debts
SELECT *, to_amount::DOUBLE / (sum(from_amount) OVER (PARTITION BY month_end, from_bucket))::DOUBLE
              AS roll_rate
FROM (
    SELECT a.month_end, a.bucket AS from_bucket, coalesce(b.bucket, 'settled') AS to_bucket,
           count(*) AS debt_count, sum(a.unpaid) AS from_amount,
           coalesce(sum(b.unpaid), 0) AS to_amount
    FROM month_end_debts a
    LEFT JOIN month_end_debts b
           ON b.transaction_id = a.transaction_id AND b.month_end = last_day(a.month_end + 1)
    WHERE year(a.month_end) = 2025
    GROUP BY ALL
)
