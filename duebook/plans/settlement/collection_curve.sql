-- uses: lined_up_debts, fifo_payment_allocation
WITH cohorts AS (
    SELECT date_trunc('month', transaction_date)::DATE AS cohort_month, sum(amount) AS billed_amount
    FROM lined_up_debts GROUP BY ALL
), receipts AS (
    SELECT date_trunc('month', transaction_date)::DATE AS billed_in, credit_date, allocated_amount
    FROM fifo_payment_allocation JOIN lined_up_debts USING (transaction_id)
)
SELECT cohort_month, months_after, billed_amount,
       coalesce(sum(allocated_amount), 0) AS collected_amount,
       collected_amount::DOUBLE / billed_amount::DOUBLE AS collected_share
FROM (SELECT *, unnest(range(13))::INT AS months_after FROM cohorts)
LEFT JOIN receipts
       ON billed_in = cohort_month AND credit_date <= last_day(cohort_month + to_months(months_after))
GROUP BY cohort_month, months_after, billed_amount
