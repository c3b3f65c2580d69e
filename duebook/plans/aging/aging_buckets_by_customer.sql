-- uses: aged_items
SELECT customer_code,
       sum(if(bucket = 'not_due', amount, 0)) AS not_due,
       sum(if(bucket = 'late_1_30', amount, 0)) AS late_1_30,
       sum(if(bucket = 'late_31_60', amount, 0)) AS late_31_60,
       sum(if(bucket = 'late_61_90', amount, 0)) AS late_61_90,
       sum(if(bucket = 'late_over_90', amount, 0)) AS late_over_90,
       sum(if(bucket = 'no_due_date', amount, 0)) AS no_due_date,
       sum(amount) AS open_amount, count(*) AS item_count,
       min(payment_due_date) FILTER (amount > 0) AS oldest_due_date
FROM aged_items
GROUP BY customer_code
