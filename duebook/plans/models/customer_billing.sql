SELECT account_id, document_count, billed_amount,
       least(1, greatest(0, coalesce(paid, 0)::DOUBLE / billed_amount::DOUBLE)) AS paid_share
FROM (
    SELECT account_id, count(*) AS document_count, sum(current_balance) AS billed_amount
    FROM account_transactions
    WHERE account_type_code = 3 AND account_id IS NOT NULL AND current_balance > 0
    GROUP BY account_id
)
LEFT JOIN (
    SELECT account_id, sum(amount) AS paid FROM payments WHERE account_type_code = 3 GROUP BY ALL
) USING (account_id)
