-- uses: customer_statement
WITH day_ends AS (
    SELECT account_id, entry_date,
           sum(sum(entry_amount)) OVER (PARTITION BY account_id ORDER BY entry_date) AS closing
    FROM customer_statement WHERE entry_date <= DATE '2025-12-31'
    GROUP BY account_id, entry_date
), daily AS (
    SELECT calendar.account_id, today, coalesce(closing, 0) AS balance
    FROM (
        SELECT account_id, DATE '2025-01-01' + unnest(range(365))::INT AS today
        FROM (SELECT DISTINCT account_id FROM day_ends)
    ) calendar
    ASOF LEFT JOIN day_ends ON day_ends.account_id = calendar.account_id AND today >= entry_date
)
SELECT account_id, max(balance) AS peak_balance,
       first(today ORDER BY balance DESC, today) AS peak_date,
       sum(balance)::DOUBLE / 365 AS average_balance,
       (count(*) FILTER (balance > 0))::INT AS days_in_debt
FROM daily
GROUP BY account_id
