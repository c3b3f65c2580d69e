-- uses: aged_items, current_salesperson
SELECT salesperson_code,
       (row_number() OVER (
           PARTITION BY salesperson_code ORDER BY overdue_amount DESC, customer_code
       ))::INT AS rank_no,
       customer_code, overdue_amount, overdue_count,
       sum(overdue_amount) OVER (PARTITION BY salesperson_code) AS portfolio_overdue
FROM (
    SELECT customer_code, coalesce(s.salesperson_code, '') AS salesperson_code,
           sum(amount) AS overdue_amount, count(*) AS overdue_count
    FROM aged_items
    LEFT JOIN current_salesperson s ON account_type_code = 3 AND account_id = customer_code
    WHERE days_late > 0
    GROUP BY ALL
)
WHERE overdue_amount > 0
QUALIFY rank_no <= 10
