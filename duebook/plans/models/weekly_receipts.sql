-- What came in per channel and forecast week, beside the mean week of the year before.
SELECT sales_channel_code, week_start,
       coalesce(sum(amount) FILTER (payment_date - week_start BETWEEN 0 AND 6), 0) AS actual_amount,
       coalesce(sum(amount) FILTER (DATE '2026-01-05' - payment_date BETWEEN 1 AND 364), 0) / 52
           AS usual_amount
FROM (SELECT *, DATE '2026-01-05' + 7 * unnest(range(6))::INT AS week_start FROM account_master)
LEFT JOIN payments USING (account_type_code, account_id)
WHERE account_type_code = 3
GROUP BY ALL
