SELECT payment_id, lag(payment_id) OVER alike AS previous_payment_id,
       (payment_date - lag(payment_date) OVER alike)::INT AS days_apart,
       account_type_code, account_id, payment_date, amount
FROM payments
WHERE amount > 0 AND account_type_code IS NOT NULL AND account_id IS NOT NULL
  AND payment_date IS NOT NULL
WINDOW alike AS (
    PARTITION BY account_type_code, account_id, amount ORDER BY payment_date, payment_id
)
QUALIFY days_apart <= 3
