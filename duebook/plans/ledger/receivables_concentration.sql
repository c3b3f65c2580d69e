-- uses: balance_rollup
SELECT customer_code, total_balance,
       row_number() OVER ranking AS rank_no,
       sum(total_balance) OVER ranking AS cumulative_balance,
       (sum(total_balance) OVER ranking)::DOUBLE / (sum(total_balance) OVER ())::DOUBLE
           AS cumulative_share
FROM balance_rollup
WHERE customer_code IS NOT NULL AND total_balance > 0
WINDOW ranking AS (ORDER BY total_balance DESC, customer_code)
