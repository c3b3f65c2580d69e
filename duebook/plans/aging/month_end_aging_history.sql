-- uses: month_end_debts
SELECT account_id, month_end,
       sum(if(bucket = 'not_due', unpaid, 0)) AS not_due,
       sum(if(bucket = 'late_1_30', unpaid, 0)) AS late_1_30,
       sum(if(bucket = 'late_31_60', unpaid, 0)) AS late_31_60,
       sum(if(bucket = 'late_61_90', unpaid, 0)) AS late_61_90,
       sum(if(bucket = 'late_over_90', unpaid, 0)) AS late_over_90,
       sum(if(bucket = 'no_due_date', unpaid, 0)) AS no_due_date,
       sum(unpaid) AS open_amount, count(*) AS open_count
FROM month_end_debts
WHERE year(month_end) = 2025
GROUP BY account_id, month_end
