-- uses: judged_changes
SELECT * EXCLUDE (change_type, verdict) REPLACE (
    row_number() OVER (ORDER BY change_id) + coalesce(greatest(
        (SELECT max(transaction_id) FROM account_transactions),
        (SELECT max(transaction_id) FROM transaction_feed)
    ), 0) AS transaction_id
)
FROM judged_changes
WHERE verdict = 'ok' AND change_type = 'I'
