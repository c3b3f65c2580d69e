-- uses: aged_items
SELECT *, sum(due_amount) OVER (PARTITION BY company_code ORDER BY week_start) AS cumulative_amount
FROM (
    SELECT company_code,
           date_trunc('week', if(days_late < 0, payment_due_date, DATE '2026-01-01'))::DATE
               AS week_start,
           count(*) AS item_count, sum(amount) AS due_amount
    FROM aged_items
    GROUP BY ALL
)
